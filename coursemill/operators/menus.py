"""Search assignments and build the menu that a course displays for a search term.

An assignment matches if the normalised term is empty or a literal substring of its lower-cased
title, summary or any single tag. There are no wildcards and no Unicode normalisation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.lists import array_length, let, array_or_empty
from coursemill.functions.text import normalize_term
from coursemill.operators import flatten
from coursemill.operators.courses import (
    assignment_count,
    first_course_position,
    resolve_course,
)
from coursemill.operators.flatten import ASSIGNMENT_KEY
from coursemill.plans.joins import skew_safe_join
from coursemill.session import parallelism

OK = "ok"
NO_RESULTS = "no_results"
NO_ASSIGNMENTS = "no_assignments"

MENU_KEY = ["course_id", "box"]
SEARCH_FIELDS = ("title", "summary", "tags")

# An uppercase separator never occurs in a lower-cased term, so no match can span two fields.
# This letter does not compose with any accent, so Unicode normalisation also preserves it.
FIELD_SEPARATOR = "Q"

# Searches in a large course cost far more than Spark's size estimates suggest. Large courses are
# replicated in proportion to their assignment count, and searches are salted across the replicas.
ASSIGNMENTS_PER_REPLICA = 100
MAX_REPLICAS = 32
REPLICA_KEY = ["course_pos", "replica"]

# A row that looks up one id in a menu joins only to the entries in that id's hash bucket. The
# requested buckets are aggregated into a single bitmask.
ID_BUCKETS = 64

_SEARCH_TEXTS_COLUMN = "search_texts"


def search_texts() -> Column:
    """Build an array with one lower-cased string of searchable fields per assignment."""

    def concat_fields(entry: Column) -> Column:
        title = F.lower(entry["title"])
        summary = F.lower(entry["summary"])
        return F.concat_ws(
            FIELD_SEPARATOR, title, summary, F.transform(entry["tags"], F.lower)
        )

    return F.transform(array_or_empty(flatten.entries(*SEARCH_FIELDS)), concat_fields)


def prepare_for_search(courses: DataFrame) -> DataFrame:
    """Select the columns menus need and precompute search texts. Materialise the result for reuse."""
    entries = F.arrays_zip(
        *(F.col(f"assignments.{name}").alias(name) for name in ("id", "title"))
    )
    return courses.select(
        "course_pos",
        "id",
        entries.alias("assignments"),
        search_texts().alias(_SEARCH_TEXTS_COLUMN),
    )


def matching_positions(texts: Column | str, term: Column) -> Column:
    """Return the positions of the search texts that contain a normalised term."""

    def get_match_position(text: Column, position: Column) -> Column:
        return F.when(text.contains(term), position).otherwise(-1)

    return F.array_remove(F.transform(texts, get_match_position), -1)


def menu_status(has_matches: Column | None = None) -> Column:
    """Derive the menu status from `term` and `has_matches` (default: `n_matches > 0`).

    A non-empty term with no matches gives `NO_RESULTS`, even if the course has no assignments.
    """
    return (
        F.when(F.col("n_matches") > 0 if has_matches is None else has_matches, OK)
        .when(F.col("term") != "", NO_RESULTS)
        .otherwise(NO_ASSIGNMENTS)
        .alias("status")
    )


def _replica_count() -> Column:
    uncapped_count = F.floor(assignment_count() / ASSIGNMENTS_PER_REPLICA) + 1
    return F.least(uncapped_count, F.lit(MAX_REPLICAS)).alias("n_replicas")


def route_searches(searches: DataFrame, courses: DataFrame) -> DataFrame:
    """Resolve each `course_id` to a `course_pos` and assign a `replica` by hashing `term`."""
    return (
        resolve_course(searches, courses, _replica_count())
        .withColumn("replica", F.pmod(F.xxhash64("term"), F.col("n_replicas")))
        .drop("found", "n_replicas")
    )


def replicate_courses(courses: DataFrame, *columns: Column) -> DataFrame:
    """Return one row per course and `replica` with the given columns."""
    return (
        courses.select("course_pos", _replica_count(), *columns)
        .withColumn("replica", F.explode(F.sequence(F.lit(0), F.col("n_replicas") - 1)))
        .drop("n_replicas")
    )


def search_courses(searches: DataFrame, courses: DataFrame) -> DataFrame:
    """Match the normalised `term` of each routed search against its course.

    Adds `n_matches` and the parallel arrays `menu_positions`, `menu_ids` and `menu_titles`.
    The search runs once per row, so deduplicate the input first.
    """
    replicas = replicate_courses(
        courses,
        (
            F.col(_SEARCH_TEXTS_COLUMN)
            if _SEARCH_TEXTS_COLUMN in courses.columns
            else search_texts()
        ).alias("_texts"),
        F.col("assignments.id").alias("_ids"),
        F.col("assignments.title").alias("_titles"),
    )

    def select_matches(array_col: str) -> Column:
        return F.transform(
            "menu_positions", lambda position: F.get(array_col, position)
        )

    n_matches = array_length("menu_positions")
    return (
        skew_safe_join(searches, replicas, REPLICA_KEY)
        .withColumn("menu_positions", matching_positions("_texts", F.col("term")))
        .select(
            *searches.columns,
            n_matches.alias("n_matches"),
            "menu_positions",
            select_matches("_ids").alias("menu_ids"),
            select_matches("_titles").alias("menu_titles"),
        )
    )


def _build_menus(searches: DataFrame, courses: DataFrame) -> DataFrame:
    """Add `course_pos`, `term` and the menu to distinct pairs of `course_id` and search `box`."""
    searches = searches.withColumn("term", normalize_term("box"))
    # Search rows are small but expensive to process, so Spark must not coalesce these partitions.
    searches = searches.repartition(
        parallelism(searches.sparkSession), "term", "course_id"
    )
    return search_courses(route_searches(searches, courses), courses)


def with_menu(df: DataFrame, courses: DataFrame) -> DataFrame:
    """Add the full menu to each row, computing it once per distinct `MENU_KEY`."""
    return skew_safe_join(
        df, _build_menus(df.select(*MENU_KEY).distinct(), courses), MENU_KEY
    )


def with_menu_entry(
    df: DataFrame, courses: DataFrame, assignment_id: Column
) -> DataFrame:
    """Add `course_pos`, `term`, `n_matches` and two menu entries to each row, without the full menu.

    `first` is the first menu entry, and `chosen` is the first that matches `assignment_id`. Each is
    null or a struct with `place` (index in the menu), `pos` (index in the course), `id` and `title`.
    """

    def hash_to_bucket(id_col: Column) -> Column:
        return F.pmod(F.hash(id_col), ID_BUCKETS).alias("bucket")

    def build_entry(position: Column, menu_index: Column) -> Column:
        entry_id = F.get("menu_ids", menu_index)
        title = F.get("menu_titles", menu_index)
        fields = {"place": menu_index, "pos": position, "id": entry_id, "title": title}
        return F.struct(
            *(value.alias(name) for name, value in fields.items()),
            hash_to_bucket(entry_id),
        )

    def group_by_bucket(entries: Column) -> Column:
        def build_bucket(bucket: Column) -> Column:
            bucket_entries = F.filter(
                entries, lambda entry: entry["bucket"] == bucket
            ).alias("_entries")
            return F.struct(
                bucket.alias("_bucket"),
                F.get(entries, 0).alias("first"),
                bucket_entries,
            )

        bucket_ids = F.sequence(F.lit(0), F.lit(ID_BUCKETS - 1))
        return F.transform(
            F.filter(bucket_ids, lambda n: F.getbit("_buckets", n) == 1), build_bucket
        )

    df = df.withColumn("_bucket", hash_to_bucket(assignment_id))
    searches = df.groupBy(*MENU_KEY).agg(
        F.expr("bit_or(shiftleft(1L, _bucket)) AS _buckets")
    )
    requested_buckets = F.inline(
        let(F.transform("menu_positions", build_entry), group_by_bucket)
    )
    menu_lookup = _build_menus(searches, courses).select(
        *MENU_KEY, "course_pos", "term", "n_matches", requested_buckets
    )
    chosen_entry = F.get(
        "_entries", F.array_position("_entries.id", assignment_id).cast("int") - 1
    )
    joined = skew_safe_join(df, menu_lookup, [*MENU_KEY, "_bucket"]).withColumn(
        "chosen", chosen_entry
    )
    return joined.drop("_bucket", "_entries")


def displayed_entry() -> Column:
    """Return the entry to display: `chosen` if it is in the menu, otherwise `first`."""
    return F.coalesce("chosen", "first")


def assignment_search(
    courses: DataFrame, term: str, course_id: str | None = None
) -> DataFrame:
    """Return the assignments that match `term`, flagging which fields matched.

    Searches all courses, or only the course that `course_id` resolves to if it is given.
    """
    if course_id is not None:
        matched_pos = first_course_position(courses.filter(F.col("id") == course_id))
        courses = courses.filter(
            F.col("course_pos")
            == F.coalesce(matched_pos, first_course_position(courses))
        )
    normalized_term = normalize_term(F.lit(term))

    def contains_term(text: Column) -> Column:
        return F.coalesce(F.lower(text).contains(normalized_term), F.lit(False))

    return (
        flatten.assignments(courses, "id", *SEARCH_FIELDS)
        .select(
            *ASSIGNMENT_KEY,
            "assignment_id",
            "title",
            contains_term(F.col("title")).alias("in_title"),
            contains_term(F.col("summary")).alias("in_summary"),
            F.exists(array_or_empty("tags"), contains_term).alias("in_tags"),
        )
        .filter(
            (normalized_term == "")
            | F.col("in_title")
            | F.col("in_summary")
            | F.col("in_tags")
        )
    )


def course_search_summary(courses: DataFrame, term: str) -> DataFrame:
    """Return the number of assignments matching `term` and the first match for each course."""
    matches = matching_positions(search_texts(), normalize_term(F.lit(term)))
    return courses.withColumn("matches", matches).select(
        "course_pos",
        F.col("id").alias("course_id"),
        assignment_count().alias("n_assignments"),
        array_length("matches").alias("n_matches"),
        F.get("matches", 0).alias("first_match_pos"),
        F.get("assignments.id", F.get("matches", 0)).alias("first_match_id"),
    )
