"""File inventory, catalog link audits and download statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions import markup, paths
from coursemill.functions.text import decode_text, nfc
from coursemill.operators import flatten
from coursemill.operators.events import OPEN_FILE, is_kind
from coursemill.operators.flatten import ASSIGNMENT_KEY
from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.plans.reachability import hop_counts


def _content_size() -> Column:
    return F.octet_length("content").cast("bigint").alias("n_bytes")


def _folded(path: Column) -> Column:
    """Normalise a path to lowercase NFC for comparison."""
    return F.lower(nfc(path))


def _folders(files: DataFrame) -> DataFrame:
    """Return one row per distinct directory `prefix` and each `folder` along that path."""
    prefixes = files.select(paths.directory_prefix("path").alias("prefix")).distinct()
    return prefixes.withColumn(
        "folder", F.explode(paths.parent_directories(F.col("prefix")))
    )


def _referenced_paths(courses: DataFrame) -> DataFrame:
    return flatten.references(courses).filter("path != ''").select("path").distinct()


def classify_files(files: DataFrame) -> DataFrame:
    """Return the extension and preview type of each file."""
    return files.select(
        "path",
        paths.extension("path").alias("extension"),
        paths.preview_type("path").alias("preview_type"),
    )


def encode_paths(files: DataFrame) -> DataFrame:
    """Encode each file path as a link."""
    return files.select("path", paths.encode_link("path").alias("link"))


def file_texts(files: DataFrame) -> DataFrame:
    """Return each file's size, decoded text and UTF-8 validity flag."""
    content = F.col("content")
    return files.select(
        "path",
        _content_size(),
        decode_text(content).alias("text"),
        F.is_valid_utf8(content.cast("string")).alias("valid_utf8"),
    )


def folder_sizes(files: DataFrame) -> DataFrame:
    """Compute recursive file counts and sizes per folder. The root folder is ''."""
    folder = F.col("folder")
    prefix_totals = (
        files.select("path", _content_size())
        .groupBy(paths.directory_prefix("path").alias("prefix"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min(F.struct(-F.col("n_bytes"), "path")).alias("largest"),
        )
    )
    ancestors = F.array_union(F.lit([""]), paths.parent_directories(F.col("prefix")))
    return (
        prefix_totals.withColumn("folder", F.explode(ancestors))
        .groupBy("folder")
        .agg(
            F.when(folder == "", 0)
            .otherwise(paths.slash_count(folder) + 1)
            .alias("depth"),
            F.sum("n_files").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("largest")["path"].alias("largest_path"),
        )
    )


def link_audit(courses: DataFrame, files: DataFrame) -> DataFrame:
    """Check that each attachment and preview resolves to a stored file, and classify failures."""
    path = F.col("path")
    normalized_cols = {"composed": nfc(path), "folded": _folded(path)}
    stored_paths = files.select("path").withColumns(normalized_cols)
    folders = _folders(files).select(
        F.col("folder").alias("path"), F.lit(True).alias("is_folder")
    )

    # Diagnose only the distinct unmatched paths, which are few.
    unmatched = (
        _referenced_paths(courses)
        .join(files, "path", "left_anti")
        .withColumns(normalized_cols)
    )
    unmatched = skew_safe_join(unmatched, folders.distinct(), "path")
    for join_key in normalized_cols:
        candidates = stored_paths.groupBy(join_key).agg(
            F.min("path").alias(f"same_{join_key}")
        )
        unmatched = skew_safe_join(unmatched, candidates, join_key)
    diagnostics = unmatched.select(
        "path",
        F.when(F.col("is_folder"), "folder")
        .when(F.col("same_composed").isNotNull(), "form_mismatch")
        .when(F.col("same_folded").isNotNull(), "case_mismatch")
        .otherwise("missing")
        .alias("problem"),
        F.coalesce("same_composed", "same_folded").alias("nearest"),
    )
    status = (
        F.when(path.isNull() | (path == ""), "no_path")
        .when(paths.is_external(path), "external")
        .otherwise(F.coalesce("problem", F.lit("ok")))
    )
    is_mismatch = F.col("status").isin("form_mismatch", "case_mismatch")
    return (
        skew_safe_join(flatten.references(courses), diagnostics, "path")
        .withColumn("status", status)
        .withColumn("suggestion", F.when(is_mismatch, F.col("nearest")))
        .withColumn("link_cut", F.coalesce(path.rlike("[#?]"), F.lit(False)))
        .drop("problem", "nearest")
    )


def run_folder_audit(courses: DataFrame, files: DataFrame) -> DataFrame:
    """Check that each `cd` target exists, treating it as a literal path from the site root."""
    return run_folders(courses, files).drop("command", "nearest")


def run_folders(courses: DataFrame, files: DataFrame) -> DataFrame:
    """Return each `cd` command's `target`, `status` and NFC-equivalent folder (`nearest`)."""
    argument = F.trim(F.substr("command", F.lit(len("cd ") + 1)))
    unquoted = F.regexp_replace(argument, r'(?s)\A"(.*)"\z', "$1")
    targets = (
        flatten.commands(courses)
        .filter(F.col("command").startswith("cd "))
        .withColumn("target", F.regexp_replace(unquoted, r"(?<!/)/++\z", ""))
        .withColumn("composed", nfc(F.col("target")))
    )
    folders = _folders(files).select(F.col("folder").alias("target")).distinct()
    normalized_folders = folders.withColumn("composed", nfc(F.col("target")))
    candidates = normalized_folders.groupBy("composed").agg(
        F.min("target").alias("nearest")
    )
    targets = skew_safe_join(
        targets, folders.withColumn("exact", F.lit("ok")), "target"
    )
    error_status = F.when(F.isnull("nearest"), "missing").otherwise("form_mismatch")
    status = F.coalesce("exact", error_status).alias("status")
    return skew_safe_join(targets, candidates, "composed").select(
        *ASSIGNMENT_KEY,
        "group_pos",
        "command_pos",
        "command",
        "target",
        status,
        "nearest",
    )


def _with_referenced_flag(files: DataFrame, courses: DataFrame) -> DataFrame:
    """Add `is_named`, true if the catalog references the file or one of its ancestor folders.

    Folders are matched once per distinct prefix rather than once per file and depth.
    """
    referenced = _referenced_paths(courses)
    referenced_prefixes = (
        skew_safe_join(
            _folders(files), referenced.toDF("folder"), "folder", "left_semi"
        )
        .select("prefix", F.lit(True).alias("by_folder"))
        .distinct()
    )
    flagged = files.join(referenced.withColumn("by_path", F.lit(True)), "path", "left")
    flagged = skew_safe_join(
        flagged.withColumn("prefix", paths.directory_prefix("path")),
        referenced_prefixes,
        "prefix",
    )
    is_referenced = F.coalesce("by_path", "by_folder", F.lit(False))
    return flagged.select(*files.columns, is_referenced.alias("is_named"))


def orphan_files(files: DataFrame, courses: DataFrame) -> DataFrame:
    """Find unreferenced files. A `near_miss` differs from a reference only in Unicode form or case."""
    normalized_path = _folded(F.col("path")).alias("folded")
    orphans = _with_referenced_flag(
        files.select("path", _content_size()), courses
    ).filter("NOT is_named")
    referenced = (
        _referenced_paths(courses)
        .select(normalized_path)
        .distinct()
        .withColumn("is_near", F.lit(True))
    )
    return skew_safe_join(
        orphans.select("path", "n_bytes", normalized_path), referenced, "folded"
    ).select("path", "n_bytes", F.col("is_near").isNotNull().alias("near_miss"))


def _page_links(files: DataFrame) -> DataFrame:
    """Extract the `source` and `target` of each HTML link that resolves within the site root."""
    path = F.col("path")
    pages = files.filter(
        F.lower(path).endswith(".html") | F.lower(path).endswith(".htm")
    )
    raw_links = F.array_distinct(markup.extract_links(decode_text(F.col("content"))))
    links = pages.select("path", F.explode(raw_links).alias("value")).select(
        path.alias("source"),
        paths.resolve_relative(path, F.col("value")).alias("target"),
    )
    return links.dropna()


def reachable_files(files: DataFrame, courses: DataFrame) -> DataFrame:
    """Find files reachable from the catalog, directly or via HTML links, with minimum hop counts."""
    referenced = _with_referenced_flag(files.select("path"), courses).filter("is_named")
    reachable = hop_counts(
        referenced.select(F.col("path").alias("node")), _page_links(files)
    )
    return reachable.toDF("path", "hops").join(
        files.select("path", _content_size()), "path"
    )


def course_files(files: DataFrame, courses: DataFrame) -> DataFrame:
    """Return every `path` reachable from each `course_pos`, including targets of broken links."""
    referenced = (
        flatten.references(courses)
        .filter("path != ''")
        .select("course_pos", "path")
        .distinct()
    )
    stored_paths = files.select("path", paths.directory_prefix("path").alias("prefix"))
    referenced_prefixes = skew_safe_join(
        referenced.toDF("course_pos", "folder"), _folders(files), "folder", "inner"
    )
    start_nodes = union_by_name(
        skew_safe_join(referenced, stored_paths, "path", "left_semi"),
        skew_safe_join(
            stored_paths,
            referenced_prefixes.select("course_pos", "prefix").distinct(),
            "prefix",
            "inner",
        ),
    )
    start_nodes = start_nodes.select(
        "course_pos", F.col("path").alias("node")
    ).distinct()
    return hop_counts(start_nodes, _page_links(files)).select(
        "course_pos", F.col("node").alias("path")
    )


def file_open_counts(events: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate traffic per opened link and join it to its file. `path` is null for broken links."""
    open_counts = (
        events.filter(is_kind(OPEN_FILE) & F.col("arg").isNotNull())
        .select("event_id", "session_id", F.col("arg").alias("link"))
        .distinct()
        .groupBy("link")
        .agg(
            F.count("*").alias("n_opens"),
            F.countDistinct("session_id").alias("n_sessions"),
        )
        .withColumn("wanted", paths.decode_link(F.col("link")))
    )
    file_sizes = files.select(F.col("path").alias("wanted"), "path", _content_size())
    bytes_served = F.col("n_opens") * F.coalesce("n_bytes", F.lit(0))
    return skew_safe_join(open_counts, file_sizes, "wanted").select(
        "link", "path", "n_opens", "n_sessions", bytes_served.alias("bytes_served")
    )
