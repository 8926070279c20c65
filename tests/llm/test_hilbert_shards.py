import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from coursemill.llm import queries
from coursemill.llm.hilbert_shards import (
    ROW_OVERHEAD,
    file_bounds,
    hilbert_index,
    write_shards,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_rows


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(("n", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n, bits):
    columns = list("abcde"[:n])
    grid_df = make_df(
        spark,
        ", ".join(f"{c} int" for c in columns),
        product(range(1 << bits), repeat=n),
    )
    cells = sorted(
        collect_rows(
            grid_df.select(hilbert_index([F.col(c) for c in columns], bits), *columns)
        )
    )
    assert [cell[0] for cell in cells] == list(range(1 << n * bits))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(cells)
    )


def test_sample_corpus_is_written_losslessly_to_balanced_shards(
    spark, sample_corpus, sample_documents
):
    rows = queries.document_shards(spark, sample_corpus).collect()
    assert_balanced_and_contiguous(rows, 8)
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in sample_documents]
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    ]


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    points_df = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "format_string('%02d', id div 64) AS y"
    )
    shards_df = write_shards(
        points_df, f"{tmp_path}/s", ["x", "y"], 4, file_size=256 * ROW_OVERHEAD
    )
    file_stats = file_bounds(shards_df, ["x", "y"]).collect()
    assert [stats.n_rows for stats in file_stats] == [256] * 16
    assert sum(stats.x.low <= 1 <= stats.x.high for stats in file_stats) == 4
    assert sum(stats.y.low <= "40" <= stats.y.high for stats in file_stats) == 4


def test_clustered_large_rows_are_split_across_files(spark, tmp_path):
    docs_df = spark.range(400).selectExpr(
        "id AS doc_id", "if(id % 20 = 0, 1000000, NULL) AS size"
    )
    shards_df = write_shards(
        docs_df, f"{tmp_path}/s", ["size"], 2, size_column="size", file_size=2 << 20
    )
    assert_balanced_and_contiguous(shards_df.collect(), 2)
    large_row_counts_df = (
        shards_df.filter("size > 0").groupBy("_metadata.file_path").count()
    )
    assert max(row["count"] for row in large_row_counts_df.collect()) <= 3


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(
    spark, tmp_path
):
    rows = [(7, "same", 1.0, "a")] * 20 + [(None, None, None, None)] * 3
    rows += [(1, "", float("inf"), "b"), (2, "x" * 2_000_000, -1.0, None)]
    docs_df = make_df(
        spark, "doc_id bigint, text string, score double, source string", rows
    )
    conflicting_df = with_conflicting_columns(
        docs_df, "shard", "slot", "run", "curve", "tie", "place"
    )
    stored_rows = write_shards(
        conflicting_df, f"{tmp_path}/s", ["score", "source"], 4
    ).collect()
    assert_balanced_and_contiguous(stored_rows, 4)
    assert sorted(repr(tuple(row[:4])) for row in stored_rows) == sorted(
        map(repr, rows)
    )
    assert all(row.run == {1: "run"} for row in stored_rows)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    stored_rows = write_shards(
        spark.range(n_rows), f"{tmp_path}/s", ["id"], 8, id_column="id"
    ).collect()
    assert len(stored_rows) == n_rows
    assert_balanced_and_contiguous(stored_rows, 8)
