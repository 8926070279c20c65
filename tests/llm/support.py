"""Shared test data and helpers for the training-data operators. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, get_executed_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "Plain words, twice.",
    "Plain words, twice.",
    "it's  they'LL\n\n  we've   done   ",
    "a \u00a0b\u00a0 c\u2003 \u3000  d\x85 \n\u2028 e\u1680  f\x1c g",
    "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301x 한글 漢字 😀👩‍👩‍👧 \x00\ufeff\ufffd \u0558\U00011de0",
    "<|endoftext|>a  <|endoftext|> b<|endoftext|><|endoftext|><|startoftext|> <|endof",
    "12345678 3.14 ²½ ====== aaaaaaaaaaaaaaaaa ................",
]


def random_words(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstuvé"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add `extra_cols` plus columns whose names collide with the operators' internal columns."""
    internal_cols = ("row", "result", "origin", "key", "id", "count", "_range", "a.b")
    return df.withColumns(
        {
            name: F.create_map(F.lit(1), F.lit(name))
            for name in (*internal_cols, *extra_cols)
        }
    )


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
