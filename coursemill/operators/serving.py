"""Batch processing of menu requests. A request has a course id, a search term and a selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import normalize_term, trim_search_term
from coursemill.operators import flatten
from coursemill.operators.menus import (
    REPLICA_KEY,
    menu_status,
    route_searches,
    search_courses,
    displayed_entry,
    with_menu,
    with_menu_entry,
)
from coursemill.plans.joins import skew_safe_join


def normalize_terms(requests: DataFrame) -> DataFrame:
    """Trim and lowercase each request's search term."""
    return requests.select(
        "request_id", trim_search_term("term").alias("trimmed")
    ).withColumns(
        {"normalized": F.lower("trimmed"), "is_empty": F.col("trimmed") == ""}
    )


def _with_selection(requests: DataFrame, courses: DataFrame) -> DataFrame:
    search_inputs = requests.withColumnRenamed("term", "box")
    return with_menu_entry(search_inputs, courses, F.col("assignment_id"))


def serve_requests(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each request's course, match count, status and displayed assignment.

    A search with no matches displays nothing but preserves the selection.
    """
    selected_id = F.col("assignment_id")
    shown_entry = displayed_entry()
    return _with_selection(requests, courses).select(
        "request_id",
        "course_pos",
        "term",
        "n_matches",
        menu_status(),
        shown_entry["pos"].alias("shown_pos"),
        shown_entry["id"].alias("shown_id"),
        shown_entry["title"].alias("shown_title"),
        F.when(F.col("n_matches") > 0, shown_entry["id"])
        .otherwise(selected_id)
        .alias("stored_id"),
    )


def resolve_requests(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Normalize each request's `term` and route the request to a `course_pos` and `replica`."""
    return route_searches(requests.withColumn("term", normalize_term("term")), courses)


def distinct_searches(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each distinct `course_pos` and `term` with `n_requests`, match count and status."""
    grouped = resolve_requests(requests, courses).groupBy(*REPLICA_KEY, "term")
    request_counts = grouped.agg(F.count("*").alias("n_requests"))
    return search_courses(request_counts, courses).select(
        *request_counts.columns, "n_matches", menu_status()
    )


def aggregate_requests(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Count requests and matches by course and status."""
    return (
        distinct_searches(requests, courses)
        .groupBy("course_pos", "status")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum(F.col("n_requests") * F.col("n_matches")).alias("total_matches"),
        )
    )


def assignment_lookup(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Check whether each request's selection exists in its course and matches its search."""
    known_ids = (
        flatten.assignments(courses, "id")
        .filter(F.col("assignment_id").isNotNull())
        .select("course_pos", "assignment_id", F.lit(True).alias("is_known"))
        .distinct()
    )
    search_results = _with_selection(requests, courses).select(
        "request_id",
        "course_pos",
        "assignment_id",
        F.col("chosen.pos").alias("assignment_pos"),
        "chosen.title",
    )
    return skew_safe_join(
        search_results, known_ids, ["course_pos", "assignment_id"]
    ).select(
        "request_id",
        "course_pos",
        F.col("is_known").isNotNull().alias("in_course"),
        F.col("assignment_pos").isNotNull().alias("found"),
        "assignment_pos",
        "title",
    )


def request_menus(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Return one row per request and menu entry. Entries sharing the shown id are also active."""
    is_shown = F.col("menu_pos") == F.col("place")
    has_shown_id = F.coalesce(
        F.col("entry.menu_ids") == F.col("shown_id"), F.lit(False)
    )
    selected_index = (
        F.array_position("menu_ids", F.col("assignment_id")).cast("int") - 1
    )
    return (
        with_menu(requests.withColumnRenamed("term", "box"), courses)
        .withColumn("place", F.greatest(selected_index, F.lit(0)))
        .select(
            "request_id",
            "course_pos",
            "place",
            F.get("menu_ids", "place").alias("shown_id"),
            F.posexplode(F.arrays_zip("menu_positions", "menu_ids")).alias(
                "menu_pos", "entry"
            ),
        )
        .select(
            "request_id",
            F.col("entry.menu_positions").alias("assignment_pos"),
            "course_pos",
            "menu_pos",
            F.col("entry.menu_ids").alias("assignment_id"),
            is_shown.alias("is_shown"),
            (is_shown | has_shown_id).alias("is_active"),
        )
    )
