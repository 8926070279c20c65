"""Convert raw documents to shuffled token ids: language filter, near-dedup, source mix, BPE.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage reads the previous stage's output. Results are materialized to shared storage between
stages, so losing an executor only causes recomputation within one stage. Every stage returns empty
output for empty input and never truncates text. All stages except the last pass their input
columns through unchanged, including any extra columns and null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from coursemill.llm import bpe
from coursemill.llm.corpus import (
    BYTE_TOKENIZER,
    DEFAULT_MIX_CONFIG,
    read_table,
    assign_round_robin_weights,
    token_digests,
    tokenizer_path,
)
from coursemill.llm.language_id import filter_by_language_score, fit_language_model
from coursemill.llm.mixing import mix_sources
from coursemill.llm.near_duplicates import drop_near_duplicates
from coursemill.session import build_session
from coursemill.sources.folders import Scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's language labels.

    Drops texts that are null, have no letters, are too short to classify or are in other languages.
    A row's own label is not used to classify it, and duplicate rows get the same result.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the lowest id.

    Duplicate rows are reduced to one. Texts with no words are never clustered and are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 150% of the corpus word count by source weight into shuffled shards.

    Each row appears at most twice and keeps its id. A null source is treated as its own source.
    Texts with no words are dropped.
    """
    return mix_sources(docs, assign_round_robin_weights(docs), DEFAULT_MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Row order is preserved within each shard. Null or empty text produces no token ids.
    """
    encoded_df = bpe.round_trip(docs, tokenizer_path(BYTE_TOKENIZER))
    return encoded_df.select("doc_id", "lang", "source", *token_digests(), "token_ids")


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, deleting intermediate outputs."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the token table")
    options = parser.parse_args()
    run(build_session(), options.corpus_dir).write.parquet(options.output_dir)
