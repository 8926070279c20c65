"""Course-level views of the catalog: lookups, totals, cards, headers, pages and colors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions import colors, labels
from coursemill.functions.lists import array_length, array_or_empty
from coursemill.plans.joins import skew_safe_join


def assignment_count() -> Column:
    """Count a course's assignments, reading only one nested field."""
    return array_length("assignments.id")


def first_course_position(courses: DataFrame) -> Column:
    """Return the position of the landing page's course as a scalar subquery."""
    return courses.agg(F.min("course_pos")).scalar()


def resolve_course(
    rows: DataFrame, courses: DataFrame, *columns: Column | str
) -> DataFrame:
    """Look up each row's `course_id`, adding `found` and the course's `course_pos` and `columns`.

    Duplicate ids resolve to the lowest position. A null or unknown id falls back to the first
    course in the catalog.
    """
    if columns:
        first_course = F.min_by(F.struct("course_pos", *columns), "course_pos")
    else:
        # A plain min avoids a sort-based aggregation.
        first_course = F.struct(F.min("course_pos").alias("course_pos"))
    courses_by_id = (
        courses.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("course_id"))
        .agg(first_course.alias("_course"))
    )
    return (
        skew_safe_join(rows, courses_by_id, "course_id")
        .withColumn("found", F.col("_course").isNotNull())
        .withColumn(
            "_course", F.coalesce("_course", courses.agg(first_course).scalar())
        )
        .select(*rows.columns, "found", "_course.*")
    )


def course_lookup(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Resolve each request to a course, with its id, code and name."""
    request_keys = requests.select("request_id", "course_id")
    resolved_id = F.col("id").alias("resolved_id")
    return resolve_course(request_keys, courses, resolved_id, "code", "name").drop(
        "course_id"
    )


def _code_label() -> Column:
    return labels.format_template(labels.COURSE_CODE_TEMPLATE, F.col("code")).alias(
        "code_label"
    )


def _catalog_total_columns() -> list[Column]:
    n_courses = F.count("*")
    n_assignments = F.coalesce(F.sum(assignment_count()), F.lit(0))
    return [
        n_courses.alias("n_courses"),
        n_assignments.alias("n_assignments"),
        labels.format_template(labels.COURSE_TOTAL_TEMPLATE, n_courses).alias(
            "courses_label"
        ),
        labels.format_template(labels.ASSIGNMENT_TOTAL_TEMPLATE, n_assignments).alias(
            "assignments_label"
        ),
    ]


def _page_status() -> Column:
    return (
        F.when(assignment_count() > 0, "ok").otherwise("no_assignments").alias("status")
    )


def catalog_totals(courses: DataFrame) -> DataFrame:
    """Return one row with the course and assignment counts and their labels."""
    return courses.agg(*_catalog_total_columns())


def landing_page(courses: DataFrame) -> DataFrame:
    """Return one row with the totals and the course, accent and assignment shown on page load."""
    page = F.struct(
        "course_pos",
        F.col("id").alias("course_id"),
        "name",
        _code_label(),
        "accent",
        _page_status(),
        F.get("assignments.id", 0).alias("assignment_id"),
        F.get("assignments.title", 0).alias("title"),
    )
    return (
        courses.agg(
            *_catalog_total_columns(), F.min_by(page, "course_pos").alias("page")
        )
        .select("*", "page.*")
        .drop("page")
        .withColumn("accent", colors.accent_or_default(F.col("accent")))
    )


def default_selection(courses: DataFrame) -> DataFrame:
    """Return each course's first assignment and flag the course shown on the landing page."""
    return courses.select(
        "course_pos",
        F.col("id").alias("course_id"),
        F.get("assignments.id", 0).alias("assignment_id"),
        (F.col("course_pos") == first_course_position(courses)).alias("is_landing"),
    )


def course_cards(courses: DataFrame, active_id: str | None = None) -> DataFrame:
    """Build course cards, marking those with `active_id` (default: the first course's) active."""
    first_id = courses.agg(F.min_by("id", "course_pos")).scalar()
    active_id_col = first_id if active_id is None else F.lit(active_id)
    return courses.select(
        "course_pos",
        F.col("id").alias("course_id"),
        "code",
        "name",
        "summary",
        assignment_count().alias("n_assignments"),
        labels.format_template(labels.CARD_COUNT_TEMPLATE, assignment_count()).alias(
            "count_label"
        ),
        F.coalesce(F.col("id") == active_id_col, F.lit(False)).alias("is_active"),
    )


def course_header(courses: DataFrame) -> DataFrame:
    """Return each course's header as one row per tag, or a single row if it has no tags."""
    return courses.select(
        "*", F.posexplode_outer("tags").alias("tag_pos", "tag")
    ).select(
        "course_pos",
        "tag_pos",
        F.col("id").alias("course_id"),
        _code_label(),
        "name",
        "summary",
        "tag",
    )


def course_pages(courses: DataFrame) -> DataFrame:
    """Return the page each card opens. A duplicate id resolves to the first course with that id."""
    cards = courses.select(
        F.col("course_pos").alias("card_pos"), F.col("id").alias("course_id")
    )
    page = F.struct(
        _code_label(),
        "name",
        "summary",
        colors.accent_or_default(F.col("accent")).alias("accent"),
        array_or_empty("assignments.title").alias("menu"),
        _page_status(),
        F.get("assignments.id", 0).alias("assignment_id"),
    )
    pages = courses.select("course_pos", page.alias("page"))
    return skew_safe_join(resolve_course(cards, courses), pages, "course_pos").select(
        F.col("card_pos").alias("course_pos"),
        F.col("course_pos").alias("opened_pos"),
        (F.col("card_pos") == first_course_position(courses)).alias("is_landing"),
        "page.*",
    )


def with_rgb(rows: DataFrame, color_col: str) -> DataFrame:
    """Parse a hex color column into `r`, `g`, `b` and the string column `<color_col>_rgb`."""
    channels = {
        name: colors.parse_channel("_digits", i)
        for i, name in enumerate(colors.CHANNELS)
    }
    rgb_text = F.when(
        F.col("_digits").isNotNull(), colors.format_rgb(*map(F.col, channels))
    )
    return (
        rows.withColumn("_digits", colors.normalize_hex_color(color_col))
        .withColumns(channels)
        .withColumn(f"{color_col}_rgb", rgb_text)
        .drop("_digits")
    )


def course_accents(courses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each course's accent color (or the default), its RGB values and `extra_cols`."""
    accent = colors.accent_or_default(F.col("accent"))
    return with_rgb(
        courses.select("course_pos", *extra_cols, accent.alias("accent")), "accent"
    )
