"""Search analytics from the request log: failures, near misses, autocomplete and catalog search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.lists import array_length
from coursemill.functions.text import nfc, normalize_term
from coursemill.operators import flatten
from coursemill.operators.menus import (
    REPLICA_KEY,
    replicate_courses,
    matching_positions,
    search_texts,
)
from coursemill.operators.serving import distinct_searches, resolve_requests
from coursemill.plans.joins import skew_safe_join
from coursemill.plans.ranking import top_per_group
from coursemill.plans.substrings import count_substring_matches
from coursemill.sources.folders import materialize


def _non_empty_searches(requests: DataFrame, courses: DataFrame) -> DataFrame:
    return distinct_searches(requests, courses).filter("term != ''")


def _top_requested_terms(df: DataFrame, group_cols: list[str], limit: int) -> DataFrame:
    ranked = top_per_group(df, group_cols, [F.desc("n_requests"), "term"], limit)
    return ranked.select(*group_cols, "rank", "term", "n_requests")


def failed_search_terms(
    requests: DataFrame, courses: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each course's top zero-result terms, with their share of all its requests."""
    failed_searches = _non_empty_searches(requests, courses).filter("n_matches = 0")
    request_counts = resolve_requests(requests, courses).groupBy("course_pos").count()
    return (
        skew_safe_join(
            _top_requested_terms(failed_searches, ["course_pos"], limit),
            request_counts,
            "course_pos",
        )
        .withColumn("share", F.col("n_requests") / F.col("count"))
        .drop("count")
    )


def search_completions(
    requests: DataFrame, courses: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the most requested terms per course and prefix, among terms that have matches."""
    prefixes = (
        _non_empty_searches(requests, courses)
        .filter("n_matches > 0")
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.length("term"))))
        .withColumn("typed", F.left("term", "size"))
    )
    return _top_requested_terms(prefixes, ["course_pos", "typed"], limit)


def unicode_misses(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Find requests that would have more matches under Unicode NFC normalization."""
    search_requests = resolve_requests(requests, courses).filter("term != ''")
    texts = replicate_courses(courses, search_texts().alias("texts"))
    texts = texts.withColumn("composed_texts", F.transform("texts", nfc))
    terms = search_requests.select(*REPLICA_KEY, "term").distinct()
    terms = terms.withColumn("composed_term", nfc(F.col("term")))
    nfc_matches = matching_positions("composed_texts", F.col("composed_term"))
    affected_terms = (
        skew_safe_join(terms, texts, REPLICA_KEY)
        .select(
            "course_pos",
            "term",
            array_length(matching_positions("texts", F.col("term"))).alias("n_matches"),
            array_length(nfc_matches).alias("n_matches_nfc"),
        )
        .filter("n_matches_nfc > n_matches")
    )
    return skew_safe_join(
        search_requests, affected_terms, ["course_pos", "term"], "inner"
    ).select("request_id", "course_pos", "n_matches", "n_matches_nfc")


def _explode_halves(text: Column, word_length: Column) -> Column:
    """Explode `text` into a prefix and a suffix, sized as the halves of a word of `word_length`."""
    prefix_length = F.shiftright(word_length, 1)
    prefix = F.left(text, prefix_length)
    suffix = F.right(text, word_length - prefix_length)
    return F.posexplode(F.array(prefix, suffix)).alias("side", "half")


def spelling_hints(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Suggest the course's most frequent word at edit distance 1 for each zero-result search.

    A single edit leaves one half of a word intact, so an equi-join on course, word length and
    half finds every candidate without a cross join of terms and words.
    """
    tokens = F.split(F.lower(F.concat_ws(" ", "title", "summary", "tags")), " ")
    words = (
        flatten.assignments(courses, "title", "summary", "tags")
        .select(
            "course_pos",
            F.explode(F.array_distinct(F.array_remove(tokens, ""))).alias("hint"),
        )
        .groupBy("course_pos", "hint")
        .agg(F.count("*").alias("n_assignments"))
        .withColumn("size", F.length("hint"))
        .select("*", _explode_halves(F.col("hint"), F.col("size")))
    )
    failed_searches = (
        _non_empty_searches(requests, courses)
        .filter("n_matches = 0")
        .withColumn(
            "size", F.explode(F.sequence(F.length("term") - 1, F.length("term") + 1))
        )
        .select("*", _explode_halves(F.col("term"), F.col("size")))
    )
    return (
        skew_safe_join(
            failed_searches, words, ["course_pos", "size", "side", "half"], "inner"
        )
        .filter(F.levenshtein("term", "hint", threshold=1) == 1)
        .groupBy("course_pos", "term", "n_requests")
        .agg(
            F.min_by("hint", F.struct(-F.col("n_assignments"), "hint")).alias("hint"),
            F.max("n_assignments").alias("n_assignments"),
        )
    )


def catalog_wide_search(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Match every distinct non-empty search term against all courses."""
    terms = materialize(
        requests.groupBy("term")
        .count()
        .groupBy(normalize_term("term").alias("term"))
        .agg(F.sum("count").alias("n_requests"))
        .filter("term != ''")
    )
    texts = courses.select(
        F.col("course_pos").alias("owner"), search_texts().alias("texts")
    )
    matches = count_substring_matches(texts, terms).toDF(
        "term", "n_matches", "n_courses", "first_course_pos", "first_assignment_pos"
    )
    return terms.join(matches, "term", "left").fillna(0, ["n_matches", "n_courses"])
