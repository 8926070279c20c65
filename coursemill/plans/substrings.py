"""Substring matching between a table of terms and a table of texts, without a cross join.

An Aho-Corasick automaton finds all of its terms in a single pass over a text. A small term set is
broadcast, and every task builds the full automaton. A larger one is hash-partitioned into shards of
bounded size, and each task builds the automaton for one shard and scans one lane (hash bucket) of
the texts.
"""

import math
from collections.abc import Iterable
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.plans.arrow_rows import Batches
from coursemill.plans.joins import union_by_name
from coursemill.session import parallelism

# Terms are broadcast only if their total length does not exceed this setting.
BROADCAST_CHARS_SETTING = "spark.coursemill.maxBroadcastTermChars"
CHARS_PER_AUTOMATON = 2_000_000

# Scan about this many characters at a time to limit the matches held in memory.
CHARS_PER_SCAN = 250_000

_MATCH_COUNTS_SCHEMA = "term string, n_texts bigint, n_owners bigint, first_owner bigint, first_text bigint"


def count_substring_matches(owners: DataFrame, terms: DataFrame) -> DataFrame:
    """Return `n_texts`, `n_owners`, `first_owner` and `first_text` for each matched `term`.

    `owners` has a unique bigint `owner` and an array of non-null `texts`. `terms` should be a
    materialized table of distinct, non-empty terms. Neither texts nor terms have a length limit.
    """
    spark = terms.sparkSession
    terms = terms.select("term")
    total_chars = terms.agg(F.sum(F.length("term"))).first()[0] or 0
    if total_chars <= int(
        spark.conf.get(BROADCAST_CHARS_SETTING, str(CHARS_PER_AUTOMATON))
    ):
        broadcast_terms = spark.sparkContext.broadcast(
            terms.toArrow()["term"].to_pylist()
        )
        partial_counts = owners.mapInArrow(
            partial(_scan_broadcast_terms, broadcast_terms), _MATCH_COUNTS_SCHEMA
        )
    else:
        n_shards = math.ceil(total_chars / CHARS_PER_AUTOMATON)
        partial_counts = _partition_as_grid(owners, terms, n_shards).mapInArrow(
            _scan_sharded_terms, _MATCH_COUNTS_SCHEMA
        )
    return partial_counts.groupBy("term").agg(
        F.sum("n_texts").alias("n_texts"),
        F.sum("n_owners").alias("n_owners"),
        F.min("first_owner").alias("first_owner"),
        F.min_by("first_text", "first_owner").cast("int").alias("first_text"),
    )


def _partition_as_grid(owners: DataFrame, terms: DataFrame, n_shards: int) -> DataFrame:
    """Create one partition per (shard, lane) pair, with term rows sorted before owner rows."""
    n_lanes = math.ceil(parallelism(terms.sparkSession) / n_shards)

    def bucket_and_replicate(
        df: DataFrame,
        key: str,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        replica_ids = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        return df.withColumn(bucket_col, F.pmod(F.hash(key), n_buckets)).withColumn(
            replica_col, replica_ids
        )

    combined = union_by_name(
        bucket_and_replicate(terms, "term", "shard", n_shards, "lane", n_lanes),
        bucket_and_replicate(owners, "owner", "lane", n_lanes, "shard", n_shards),
    )
    partition_id = F.col("shard") * n_lanes + F.col("lane")
    return combined.repartitionById(
        n_shards * n_lanes, partition_id
    ).sortWithinPartitions(F.isnull("term"))


def _scan_broadcast_terms(terms: Broadcast, batches: Batches) -> Batches:
    return _count_matches(terms.value, batches)


def _scan_sharded_terms(batches: Batches) -> Batches:
    terms = []
    for batch in batches:
        terms += batch["term"].drop_null().to_pylist()
        if batch["term"].null_count:
            yield from _count_matches(
                terms, chain([batch.filter(batch["term"].is_null())], batches)
            )


def _count_matches(terms: list[str], batches: Iterable[pa.RecordBatch]) -> Batches:
    if not terms:
        return
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, term in enumerate(terms):
        automaton.add_word(term, index)
    automaton.make_automaton()
    term_lengths = np.array(list(map(len, terms)))
    n_texts, n_owners, first_owner, first_text = np.zeros((4, len(terms)), np.int64)
    for chunk in chain.from_iterable(map(_split_batch, batches)):
        term, owner, position = _find_matches(
            automaton, term_lengths, chunk.sort_by("owner")
        )
        is_new_term = np.diff(term, prepend=-1) != 0
        is_new_owner = is_new_term | (owner != np.roll(owner, 1))
        is_first = is_new_term & ((n_texts[term] == 0) | (owner < first_owner[term]))
        first_owner[term[is_first]], first_text[term[is_first]] = (
            owner[is_first],
            position[is_first],
        )
        np.add.at(n_texts, term, 1)
        np.add.at(n_owners, term[is_new_owner], 1)
    column_names = [field.split()[0] for field in _MATCH_COUNTS_SCHEMA.split(",")]
    yield pa.record_batch(
        [terms, n_texts, n_owners, first_owner, first_text], column_names
    ).filter(n_texts > 0)


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    joined = pc.binary_join(batch["texts"].cast(pa.list_(pa.string())), "")
    sizes = pc.utf8_length(joined).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHARS_PER_SCAN, prepend=-1))
    return [batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])]


def _find_matches(
    automaton: ahocorasick.Automaton, term_lengths: np.ndarray, owners: pa.RecordBatch
) -> tuple:
    """Return each distinct match's term index, owner and text position, sorted by term and text."""
    texts = owners["texts"].flatten()
    parent_rows = pc.list_parent_indices(owners["texts"]).to_numpy()
    offsets = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy()))
    matches = chain.from_iterable(automaton.iter("".join(texts.to_pylist())))
    match_end, term_idx = np.fromiter(matches, np.int64).reshape(-1, 2).T
    text_idx = np.searchsorted(offsets, match_end, "right") - 1
    within_one_text = match_end - term_lengths[term_idx] + 1 >= offsets[text_idx]
    encoded_pairs = np.sort((term_idx * len(offsets) + text_idx)[within_one_text])
    term_idx, text_idx = np.divmod(
        encoded_pairs[np.diff(encoded_pairs, prepend=-1) != 0], len(offsets)
    )
    return (
        term_idx,
        owners["owner"].to_numpy()[parent_rows[text_idx]],
        text_idx - np.searchsorted(parent_rows, parent_rows[text_idx]),
    )
