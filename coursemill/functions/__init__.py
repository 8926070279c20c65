"""Column expressions for the site's text, path, colour and number rules. All run in the JVM."""
