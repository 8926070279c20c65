"""Search jobs: menu request serving and request log analytics."""

from pyspark.sql import DataFrame, SparkSession

from coursemill.operators import courses, menus, search_reports, serving
from coursemill.sources.site import Site


def term_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase every request's search term the way the search box does."""
    return serving.normalize_terms(Site(spark, data_dir).requests)


def assignment_search(
    spark: SparkSession,
    data_dir: str,
    term: str = " MaP ",
    course_id: str | None = None,
) -> DataFrame:
    """Find assignments whose title, summary or any tag contains the term, ignoring case."""
    return menus.assignment_search(Site(spark, data_dir).courses, term, course_id)


def course_search_summary(
    spark: SparkSession, data_dir: str, term: str = "실험"
) -> DataFrame:
    """Return each course's match count and first matching assignment for a search term."""
    return menus.course_search_summary(Site(spark, data_dir).courses, term)


def course_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's course id, falling back to the first course."""
    site = Site(spark, data_dir)
    return courses.course_lookup(site.requests, site.courses)


def assignment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's selected assignment is in its course and matches its search."""
    site = Site(spark, data_dir)
    return serving.assignment_lookup(site.requests, site.courses)


def search_requests_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each request, from course lookup through assignment selection."""
    site = Site(spark, data_dir)
    return serving.serve_requests(site.requests, site.courses)


def menu_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's match count and a status giving the reason for an empty menu."""
    responses_df = search_requests_serve(spark, data_dir)
    return responses_df.select("request_id", "course_pos", "n_matches", "status")


def selection_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's filtered menu and flag the active assignment."""
    site = Site(spark, data_dir)
    return serving.request_menus(site.requests, site.courses)


def catalog_wide_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the entire catalog for every requested term."""
    site = Site(spark, data_dir)
    return search_reports.catalog_wide_search(site.requests, site.courses)


def failed_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent zero-result search terms for each course."""
    site = Site(spark, data_dir)
    return search_reports.failed_search_terms(site.requests, site.courses)


def search_unicode_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that miss results because of Unicode normalization mismatches (NFC vs NFD)."""
    site = Site(spark, data_dir)
    return search_reports.unicode_misses(site.requests, site.courses)


def search_spelling_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction from the course's vocabulary for zero-result searches."""
    site = Site(spark, data_dir)
    return search_reports.spelling_hints(site.requests, site.courses)


def search_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each course's autocomplete table from its successful searches."""
    site = Site(spark, data_dir)
    return search_reports.search_completions(site.requests, site.courses)
