"""Path expressions for previews, URLs and directories. No trimming or Unicode normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IFRAME = "iframe"
CODE = "code"

# File extensions that each viewer can preview.
VIEWER_EXTENSIONS = {
    IFRAME: "html htm pdf".split(),
    CODE: "py js ts tsx css md txt json csv yaml yml ipynb".split(),
}

# Punctuation that form encoding escapes but the site's links leave unescaped.
LINK_PUNCTUATION = ";,/?:@&=+$!~'()#"


def extension(path: Column | str) -> Column:
    """Return the lowercased text after the full path's last dot, or all of it if it has no dot."""
    return F.lower(F.substring_index(path, ".", -1))


def preview_type(path: Column | str) -> Column:
    """Return the viewer type for the file's extension, or null if it is unsupported."""
    suffix = extension(path)
    return F.coalesce(
        *(
            F.when(suffix.isin(suffixes), viewer)
            for viewer, suffixes in VIEWER_EXTENSIONS.items()
        )
    )


def _unescape(link: Column, chars: str) -> Column:
    for char in chars:
        link = F.replace(link, F.lit(f"%{ord(char):02X}"), F.lit(char))
    return link


def encode_segments(path: Column | str) -> Column:
    """Percent-encode each path segment so that '#' and '?' cannot start a fragment or query."""
    return _unescape(F.replace(F.url_encode(path), F.lit("+"), F.lit("%20")), "/")


def encode_link(path: Column | str) -> Column:
    """Percent-encode the path as the site does, leaving `LINK_PUNCTUATION` unescaped."""
    link = encode_segments(path)
    safe_chars = LINK_PUNCTUATION.replace("/", "")
    # Unescaping takes one pass over the link per character, and most paths can skip it.
    has_safe_chars = F.rlike(path, F.lit(f"[{safe_chars}]"))
    return F.when(has_safe_chars, _unescape(link, safe_chars)).otherwise(link)


def decode_link(link: Column) -> Column:
    """Decode a link to a path; return null if it does not round-trip through `encode_link`."""
    path = F.try_url_decode(F.replace(link, F.lit("+"), F.lit("%2B")))
    return F.when(encode_link(path) == link, path)


def is_external(path: Column) -> Column:
    """Check whether the path is an absolute HTTP or HTTPS URL."""
    return path.startswith("http://") | path.startswith("https://")


def slash_count(path: Column) -> Column:
    """Count the '/' separators in a path."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/")))


def directory_prefix(path: Column | str) -> Column:
    """Return the path up to and including its last '/', or '' if it has none."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def parent_directories(path: Column) -> Column:
    """Return all ancestor directories (each prefix ending before a '/'), outermost first."""
    return F.transform(
        F.array_repeat(F.lit("/"), slash_count(path)),
        lambda slash, index: F.call_function("substring_index", path, slash, index + 1),
    )


def resolve_relative(page_path: Column, link: Column) -> Column:
    """Resolve a link relative to `page_path`; return null if it traverses above the root."""

    def apply_segment(stack: Column, segment: Column) -> Column:
        depth = F.array_size(stack)
        return F.when(segment != "..", F.array_append(stack, segment)).when(
            depth > 0, F.slice(stack, 1, depth - 1)
        )

    segments = F.array_remove(
        F.split(F.concat(directory_prefix(page_path), link), "/"), "."
    )
    root = F.array().cast("array<string>")
    return F.array_join(F.aggregate(segments, root, apply_segment), "/")
