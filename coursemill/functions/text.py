"""Search term trimming, text defaults, Unicode normalization and file decoding."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters removed by JavaScript's String.prototype.trim().
BROWSER_WHITESPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def trim_search_term(typed: Column | str) -> Column:
    """Trim whitespace from a search term, treating null as an empty string."""
    return F.coalesce(F.btrim(typed, F.lit(BROWSER_WHITESPACE)), F.lit(""))


def normalize_term(typed: Column | str) -> Column:
    """Trim and lowercase a search term or tag for comparison."""
    return F.lower(trim_search_term(typed))


def normalize_tags(tags: Column | str) -> Column:
    """Normalize, deduplicate and sort tags, dropping null and empty values."""
    normalized = F.transform(F.coalesce(tags, F.array()), normalize_term)
    return F.sort_array(F.array_distinct(F.array_remove(normalized, "")))


def or_default(text: Column, default: Column | str) -> Column:
    """Return the text, or `default` if it is null or empty."""
    return F.when(text != "", text).otherwise(default)


def nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark.

    Spark treats reflective calls as non-deterministic, so project the result into its own column
    before using it as a join or grouping key.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    return F.when(
        text.isNotNull(), F.reflect(normalizer, F.lit("compose"), text, F.lit(False))
    )


def decode_text(content: Column) -> Column:
    """Decode UTF-8 as a browser does, stripping one leading BOM and replacing invalid sequences."""
    bom = codecs.BOM_UTF8
    has_bom = F.substring(content, 1, len(bom)) == F.lit(bom)
    body = F.when(has_bom, F.substr(content, F.lit(len(bom) + 1))).otherwise(content)
    return F.make_valid_utf8(body.cast("string"))


def words(*texts: Column | str) -> Column:
    """Tokenize strings or string arrays into distinct lowercase alphanumeric words."""
    tokens = F.split(F.lower(F.concat_ws(" ", *texts)), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_distinct(F.array_remove(tokens, ""))
