"""Models trained on the catalog and on user behaviour."""
