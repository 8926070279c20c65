"""Theme colour parsing that matches the lenient behaviour of browser JavaScript."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemill.functions.text import BROWSER_WHITESPACE, or_default

# The site's default theme colour, in hex and RGB.
DEFAULT_ACCENT = "#7ff0d5"
DEFAULT_ACCENT_RGB = "127, 240, 213"

CHANNELS = ("r", "g", "b")

_LEADING_HEX = rf"\A(?!0[xX])[{BROWSER_WHITESPACE}+\-]?([0-9a-fA-F]+)"


def accent_or_default(accent: Column) -> Column:
    """Replace a null or empty accent with the default, leaving malformed values unchanged."""
    return or_default(accent, DEFAULT_ACCENT)


def normalize_hex_color(color: Column | str) -> Column:
    """Remove the first '#' and expand shorthand hex; return null if the length is not 3 or 6."""
    digits = F.regexp_replace(color, r"\A([^#]*)#", "$1")
    return F.when(F.length(digits) == 6, digits).when(
        F.length(digits) == 3, F.regexp_replace(digits, r"(?s)(.)", "$1$1")
    )


def parse_channel(digits: Column | str, index: int) -> Column:
    """Parse the leading hex digits of the channel at `index`; return null if there are none."""
    hex_pair = F.substring(digits, 2 * index + 1, 2)
    magnitude = F.conv(F.regexp_extract(hex_pair, _LEADING_HEX, 1), 16, 10).cast("int")
    return magnitude * F.when(hex_pair.startswith("-"), -1).otherwise(1)


def format_rgb(*channels: Column) -> Column:
    """Format channels as a comma-separated CSS value, using 'NaN' for unparseable ones."""
    return F.concat_ws(
        ", ", *(F.coalesce(c.cast("string"), F.lit("NaN")) for c in channels)
    )
