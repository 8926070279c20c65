"""Test that Timeline matches standard window functions while bounding partition size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coursemill.plans import timeline as measures
from coursemill.plans.ranking import number_rows
from coursemill.plans.timeline import Timeline
from tests.support import assert_same_rows, at, make_df, collect_rows, settings

SCHEMA = "key string, ts timestamp_ntz, id bigint, value int"
N_ROWS = 3000


def generate_skewed_rows(n_times: int) -> list[tuple]:
    """Generate skewed rows, a third of which share one hot key.

    Non-null values are sparse enough that most timeline slices contain none.
    """
    rng = random.Random(n_times)
    return [
        (
            'hot "key"' if row_id % 3 == 0 else f"cold {rng.randrange(100)}",
            rng.choice([None, *map(at, range(n_times))]),
            row_id,
            rng.randrange(100) if rng.random() < 0.005 else None,
        )
        for row_id in range(N_ROWS)
    ]


@pytest.mark.parametrize("n_times", [0, 50], ids=["one instant", "many times"])
def test_measures_match_window_functions(spark, at_scale, n_times):
    rows = generate_skewed_rows(n_times)
    timeline = Timeline(make_df(spark, SCHEMA, rows + rows[::7]), "key", ["ts", "id"])
    value, row_id = F.col("value"), F.col("id")
    actual_df = timeline.scan(
        timeline.distinct(),
        latest=measures.latest(value),
        previous=measures.previous(row_id),
        following=measures.following(row_id),
        count=measures.running_count(row_id % 2 == 0),
        earlier=measures.earlier_max(value),
    )
    window = Window.partitionBy("key").orderBy("ts", "id")
    expected_df = make_df(spark, SCHEMA, rows).select(
        "*",
        F.last(value, ignorenulls=True).over(window).alias("latest"),
        F.lag(row_id).over(window).alias("previous"),
        F.lead(row_id).over(window).alias("following"),
        F.count_if(row_id % 2 == 0).over(window).alias("count"),
        F.max(value)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier"),
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df.toArrow())
    max_slice_size = (
        timeline.rows.groupBy(timeline.group).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < N_ROWS / 12


def test_balanced_keys_are_not_split(spark, at_scale):
    df = spark.range(N_ROWS).withColumn("key", F.col("id") % 100)
    assert not Timeline(df, "key", ["id"]).is_cut


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, at_scale):
    rows = generate_skewed_rows(50)
    timeline = Timeline(
        make_df(spark, SCHEMA, rows + rows[:1] * 1500), "key", ["ts", "id"]
    )
    assert timeline.distinct().sameSemantics(timeline.rows.distinct())
    assert timeline.distinct().count() == N_ROWS


def test_rows_are_numbered_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(
            spark.range(0, 2000, 2).repartition(5), ["id"], "number"
        )
    assert collect_rows(numbered_df, "id") == [
        (2 * index, index + 1) for index in range(1000)
    ]
