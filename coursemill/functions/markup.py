"""Column expressions for detecting and escaping HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape the ampersand first to avoid double-escaping the other entities.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def has_tag(text: Column) -> Column:
    """Check whether the text contains the start of an HTML tag, comment or declaration."""
    return text.rlike(r"<[A-Za-z/!?]")


def has_entity(text: Column) -> Column:
    """Check whether the text contains HTML character reference syntax."""
    return text.rlike(r"&#?[A-Za-z0-9]+;")


def escape_text(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in _ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def escape_attribute(text: Column) -> Column:
    """Escape text for use as HTML element content or a double-quoted attribute value."""
    return F.replace(escape_text(text), F.lit('"'), F.lit("&quot;"))


def extract_links(html: Column) -> Column:
    """Extract all href="..." and src="..." values, including matches outside tags."""
    return F.regexp_extract_all(html, F.lit(r'(?:href|src)="(?=([^"]*)")'), 1)
