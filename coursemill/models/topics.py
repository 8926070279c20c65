"""Topic clustering of assignments based on their text.

Short texts on the same subject share few words, which gives k-means too little signal. Each text is
therefore first embedded as a dense vector by power iteration (Lin and Cohen, 2010). Word vectors
are initialized randomly, then two updates alternate: a text becomes the weighted sum of its words,
and a word the mean of its texts. Texts end up close if their words occur in similar contexts. All
words are used, and no vocabulary is held in memory.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import words
from coursemill.models.k_means import with_clusters
from coursemill.operators import flatten
from coursemill.operators.flatten import ASSIGNMENT_KEY
from coursemill.plans.joins import skew_safe_join
from coursemill.sources.folders import Scratch, materialize

# Term frequency multiplier per field. Titles and tags name the subject; summaries add boilerplate.
FIELD_WEIGHTS = {"title": 2, "summary": 1, "tags": 2}

_EMBEDDING_COLUMNS = [f"axis{i}" for i in range(24)]


def assignment_topics(
    courses: DataFrame, n_topics: int = 16, n_iterations: int = 3
) -> DataFrame:
    """Return each assignment's `topic`, null if it has no text. Texts with no words share a topic."""
    weighted_words = [
        words(field) for field, weight in FIELD_WEIGHTS.items() for _ in range(weight)
    ]
    has_text = F.concat_ws("", *FIELD_WEIGHTS) != ""
    text = F.when(has_text, F.array_join(F.concat(*weighted_words), " "))
    with Scratch(courses.sparkSession, "topics") as scratch:
        assignments = scratch.keep(
            flatten.assignments(courses, *FIELD_WEIGHTS).select(
                *ASSIGNMENT_KEY, text.alias("text")
            )
        ).withColumn("text_key", F.unhex(F.md5("text")))
        tf_idf = scratch.keep(
            _compute_tf_idf(assignments.select("text_key", "text").dropna().distinct())
        )
        topics = with_clusters(
            _embed(tf_idf, n_iterations, scratch), _EMBEDDING_COLUMNS, n_topics, "topic"
        )
        return materialize(
            skew_safe_join(assignments, topics, "text_key").select(
                *ASSIGNMENT_KEY, F.isnotnull("text_key").alias("has_text"), "topic"
            )
        )


def _compute_tf_idf(texts: DataFrame) -> DataFrame:
    """Return the TF-IDF `weight` of each `word` in each distinct text."""
    tokens = texts.select("text_key", F.explode(F.split("text", " ")).alias("word"))
    term_freqs = tokens.groupBy("text_key", "word").count()
    doc_freqs = term_freqs.groupBy("word").agg(F.count("*").alias("n_texts"))
    idf = F.log((texts.count() + 1) / F.col("n_texts"))
    weight = (F.col("count") * idf).alias("weight")
    return skew_safe_join(term_freqs, doc_freqs, "word").select(
        "text_key", "word", weight
    )


def _map_dimensions(func: Callable[[str], Column]) -> list[Column]:
    return [func(dim).alias(dim) for dim in _EMBEDDING_COLUMNS]


def _embed(tf_idf: DataFrame, n_iterations: int, scratch: Scratch) -> DataFrame:
    """Return a unit vector for each text after `n_iterations` rounds of power iteration."""

    def compute_text_vectors(with_word_vectors: DataFrame) -> DataFrame:
        sums = with_word_vectors.groupBy("text_key").agg(
            *_map_dimensions(lambda dim: F.sum(F.col(dim) * F.col("weight")))
        )
        norm = F.sqrt(sum(F.col(dim) ** 2 for dim in _EMBEDDING_COLUMNS)) + 1e-12
        normalized = _map_dimensions(lambda dim: F.col(dim) / F.col("length"))
        return scratch.keep(
            sums.withColumn("length", norm).select("text_key", *normalized)
        )

    random_init = _map_dimensions(lambda dim: F.signum(F.xxhash64("word", F.lit(dim))))
    text_vectors = compute_text_vectors(tf_idf.select("*", *random_init))
    for _ in range(n_iterations):
        # Subtract the mean so boilerplate words end up near zero and texts stay separated.
        centroid = text_vectors.agg(*_map_dimensions(F.avg)).first()
        by_word = tf_idf.join(text_vectors, "text_key").groupBy("word")
        word_vectors = by_word.agg(
            *_map_dimensions(lambda dim, mean=centroid: F.avg(dim) - mean[dim])
        )
        text_vectors = compute_text_vectors(
            skew_safe_join(tf_idf, word_vectors, "word")
        )
    return text_vectors
