"""Tests for column functions, checked against Python equivalents and known examples."""

import math
import random
import unicodedata
from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursemill.functions import clock, numbers, paths, text
from coursemill.operators.courses import course_accents
from coursemill.operators.menus import FIELD_SEPARATOR
from tests.support import at, make_df

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply_to_values(spark, function, data_type: str, values: list) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def assert_maps(spark, function, expected: dict, data_type: str = "string"):
    assert (
        dict(zip(expected, apply_to_values(spark, function, data_type, list(expected))))
        == expected
    )


def test_normalize_term_trims_only_browser_whitespace_and_lowercases_unicode(spark):
    expected = {
        None: "",
        "\t\u00a0\ufeff\u3000": "",
        " A  b\n": "a  b",
        "\x85A\u200b": "\x85a\u200b",
        "İ": "i\u0307",
        "ΟΔΟΣ": "οδος",
    }
    assert_maps(spark, text.normalize_term, expected)


def test_field_separator_does_not_compose_with_combining_marks():
    marks = filter(unicodedata.combining, map(chr, range(0x20000)))
    composed = {
        unicodedata.normalize("NFC", FIELD_SEPARATOR + mark)[0] for mark in marks
    }
    assert composed == {FIELD_SEPARATOR}
    assert FIELD_SEPARATOR.lower() != FIELD_SEPARATOR


def test_nfc_composes_but_keeps_compatibility_variants(spark):
    expected = {unicodedata.normalize("NFD", "한é"): "한é", "ｚ": "ｚ", None: None}
    assert_maps(spark, text.nfc, expected)


def test_decode_text_matches_browser_utf8_decoding(spark):
    # Synthetic content, sampled from the boundaries of the UTF-8 byte ranges.
    boundary_bytes = bytes.fromhex(
        "41 0d 80 8f 90 9f a0 bb bf c0 c2 e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    rng = random.Random(0)
    contents = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(8))) for _ in range(3000)
    ]
    contents += [
        b"\xef\xbb\xbf" * count + b"x" * size for count in (1, 2) for size in (0, 1)
    ]
    expected = [raw.decode(errors="replace").removeprefix("\ufeff") for raw in contents]
    assert apply_to_values(spark, text.decode_text, "binary", contents) == expected


@few_large_examples
@given(st.lists(st.text(), min_size=50))
def test_encode_link_matches_url_quoting_and_round_trips(spark, names):
    names = (
        names + [chr(code_point) for code_point in range(128)] + ["a+b%20 (2)%2F.txt"]
    )
    links = [quote(name, safe=";,/?:@&=+$-_.!~*'()#") for name in names]
    assert apply_to_values(spark, paths.encode_link, "string", names) == links
    assert apply_to_values(spark, paths.decode_link, "string", links) == names


def test_preview_type_uses_suffix_after_last_dot_in_full_path(spark):
    expected = {"d/a.ipynb - x.PDF": "iframe", "d/a. (2).csv": "code", "md": "code"}
    expected |= dict.fromkeys(
        ["d/folder", "a.", "a.xlsx", "a.html?x=1", "v.py/readme", None]
    )
    assert_maps(spark, paths.preview_type, expected)


def test_relative_links_resolve_segment_by_segment(spark):
    expected = {
        "./x": "a/b/x",
        "../../x": "x",
        "../../../a/x": None,
        "/x": "a/b//x",
        "": "a/b/",
    }
    assert_maps(
        spark,
        lambda value: paths.resolve_relative(F.lit("a/b/p.html"), value),
        expected,
    )


def test_accent_colors_are_parsed_leniently(spark):
    expected = dict.fromkeys(["#336699", "336699", "336#699", "#369"], "51, 102, 153")
    expected |= dict.fromkeys([None, ""], "127, 240, 213") | dict.fromkeys(
        ["#12345", "##369"]
    )
    expected |= {"#1g0000": "1, 0, 0", "red": "NaN, 238, 221", "-a b0x": "-10, 11, NaN"}
    rows = [
        {"course_pos": pos, "accent": accent} for pos, accent in enumerate(expected)
    ]
    decoded = (
        course_accents(make_df(spark, "courses", rows)).orderBy("course_pos").collect()
    )
    assert [row.accent_rgb for row in decoded] == list(expected.values())


@few_large_examples
@given(st.lists(st.floats(), min_size=200))
def test_six_decimals_matches_python_formatting(spark, values):
    assert apply_to_values(spark, numbers.six_decimals, "double", values) == [
        f"{v:f}" for v in values
    ]


def test_six_decimals_rounds_ties_and_near_ties_by_exact_value(spark):
    rng = random.Random(0)
    ties = [
        rng.choice([0, 7, 10**9]) + (rng.randrange(10**6) + 0.5) / 1e6
        for _ in range(1000)
    ]
    ties += [step / 128 for step in range(128)] + [
        5e-7,
        0.9999995,
        2.0**63,
        1e25,
        5e-324,
    ]
    values = [
        math.nextafter(tie, toward) for tie in ties for toward in (-1, tie, math.inf)
    ]
    values += [-value for value in values]
    assert apply_to_values(spark, numbers.six_decimals, "double", values) == [
        f"{v:f}" for v in values
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = at(1200.000001)
    start = F.lit(str(at(0))).cast("timestamp_ntz")
    elapsed = {dst_gap_ts: 1_200_000_001, at(7200): 7_200_000_000}
    assert_maps(
        spark, lambda ts: clock.interval_to_micros(ts - start), elapsed, "timestamp_ntz"
    )
    assert_maps(spark, clock.hour_start, {dst_gap_ts: at(600)}, "timestamp_ntz")
