import random
import re

import pytest

from coursemill.llm import queries
from coursemill.llm.license_templates import LICENSE_NAMES
from coursemill.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, make_texts_df, with_conflicting_columns
from tests.support import get_executed_plan

# The copyright holder in this notice is fictional.
BSD = """Copyright 2020 Some Made-up Holder. Redistribution and use in source and binary forms, with
or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. * Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. %s THIS SOFTWARE IS PROVIDED BY THE HOLDERS "AS IS" AND"""
ENDORSEMENT = """3. Neither the name of Some Made-up Holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""


def run_license_scan(spark, texts, *templates) -> list:
    return sorted(
        scan_licenses(make_texts_df(spark, texts), *templates).drop("text").collect()
    )


def named_licenses(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(label, name.lower().split()) for label, name in LICENSE_NAMES]
    matches = [
        (offset, label)
        for offset in range(len(words))
        for label, phrase in phrases
        if words[offset : offset + len(phrase)] == phrase
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def test_license_name_detection_matches_brute_force(spark, tmp_path, sample_documents):
    texts = [doc["text"] for doc in sample_documents] + EDGE_CASE_TEXTS
    texts += ["CC-BY cc by cc_cc BY mit\nLICENSE"]
    texts += ["émit license, apache\u00a0license, mit licenses"]
    texts += ["word " * 300_000 + "GNU general public license"]
    make_texts_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.license_labels(spark, str(tmp_path))
    rows = sorted(result_df.collect())
    assert [row[1:6] for row in rows] == list(map(named_licenses, texts))
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in rows
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_template_match_requires_all_mandatory_wording(spark):
    cases = {
        BSD % "": ["bsd-2-clause"],
        BSD % ENDORSEMENT: ["bsd-3-clause"],
        (BSD % "").replace("are permitted", "are not permitted"): [],
        BSD % "3. It may not be sold.": [],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0", "apache"],
        "Some rights reserved.": [],
    }
    actual = [
        [match.label for match in row.matches]
        for row in run_license_scan(spark, list(cases))
    ]
    assert actual == list(cases.values())


def test_automata_agree_with_regular_expressions(spark):
    pattern = re.compile("(a(b)?)?c.{1,3}(ab|d(a)?)")
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcd", k=14)) for _ in range(300)]
    rows = run_license_scan(
        spark, list(map(" ".join, texts)), [("x", "[a [b]] c <any:1-3> {a b|d [a]}")]
    )
    for text, row in zip(texts, rows):
        spans = [
            (i, j) for i in range(15) for j in range(15) if pattern.fullmatch(text[i:j])
        ]
        maximal_spans = [
            (i, j) for i, j in spans if sum(a <= i and j <= b for a, b in spans) == 1
        ]
        assert [
            (m.first_word, m.first_word + m.n_words) for m in row.matches
        ] == maximal_spans


@pytest.mark.parametrize(
    "template", ["", "[a]", "a [b", "a }", "a {b]", "<x:1-2> a", "a <x>"]
)
def test_rejects_invalid_templates(spark, template):
    with pytest.raises(ValueError):
        scan_licenses(make_texts_df(spark, []), [("x", template)])


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_texts_df(spark, ["the MIT license here"]), "matches"
    )
    row = scan_licenses(docs_df).first()
    assert (row.coverage, len(row.matches), row.result) == (0.5, 1, {1: "result"})
    assert scan_licenses(docs_df.limit(0)).isEmpty()
