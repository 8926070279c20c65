"""Corpus directory helpers and settings shared by the built-in jobs and the pipeline.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`embeddings` (vec_id, embedding), `pages` (page_id, url) and `labels` (doc_id, quality, toxic).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.columns import array_literal
from coursemill.llm.mixing import MixConfig
from coursemill.llm.ordering import with_running_totals
from coursemill.sources.folders import Scratch

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
DEFAULT_MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign SOURCE_WEIGHTS round-robin to sources sorted by code point, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .select(F.isnull("source").alias("unnamed"), "source")
    )
    unit_counts = sources.withColumn("one", F.lit(1))
    scratch = Scratch(docs.sparkSession, "weights")
    ranked_sources = with_running_totals(
        unit_counts, sources.columns, {"place": "one"}, scratch
    )
    weight_index = (F.col("place") % len(SOURCE_WEIGHTS)).cast("int")
    return ranked_sources.select(
        "source", F.get(array_literal(SOURCE_WEIGHTS), weight_index).alias("weight")
    )


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of a round trip, for comparing tokenizers."""
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
