import hashlib
import random

import pytest
from tokenizers import Tokenizer

from coursemill.llm import batches, bpe, corpus, queries, word_cache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import make_df, get_executed_plan, collect_rows


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return corpus.tokenizer_path(corpus.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_corpus_token_ids_match_tokenizers_library(
    spark, sample_corpus, sample_documents, library
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded_docs = [
        (doc["doc_id"], encode_token_ids(library, doc["text"]))
        for doc in sample_documents
    ]
    result_df = queries.token_round_trips(spark, sample_corpus)
    assert sorted(collect_rows(result_df)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, False)),
        )
        for doc_id, ids in encoded_docs
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_round_trips_edge_case_and_long_texts(spark, vocabulary, library):
    words = random_words(60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words),
        "".join(words),
        "a" * 100_001,
        " " * 50_000 + "x",
    ]
    result_df = bpe.round_trip(make_texts_df(spark, texts), vocabulary).drop("text")
    assert sorted(collect_rows(result_df)) == [
        (doc_id, encode_token_ids(library, text), text or "")
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("cache_bytes", [0, 2000, 1 << 20])
def test_token_ids_are_independent_of_slicing_and_cache_size(
    spark, vocabulary, library, monkeypatch, cache_bytes
):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", cache_bytes)
    monkeypatch.setattr(batches, "SLICE_SIZE", 500)
    rng = random.Random(cache_bytes)
    fragments = [*"  \n\t'stlda1.,é\u00a0\u2003\x85—", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    result_df = bpe.encode(make_texts_df(spark, texts).coalesce(1), vocabulary).drop(
        "text"
    )
    assert sorted(collect_rows(result_df)) == [
        (i, encode_token_ids(library, t)) for i, t in enumerate(texts)
    ]


def test_decoding_arbitrary_ids_matches_tokenizers_library(spark, vocabulary, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice((256, 50_300))) for _ in range(20)]
        for _ in range(200)
    ]
    tokens_df = make_df(
        spark,
        "n int, token_ids array<int>",
        enumerate([*id_lists, None, [], [None, -1, 0]]),
    )
    decoded = [
        row[2]
        for row in sorted(collect_rows(bpe.decode(tokens_df.coalesce(1), vocabulary)))
    ]
    assert decoded == [*(library.decode(ids, False) for ids in id_lists), "", "", "!"]


def test_handles_conflicting_columns_and_empty_input(spark, vocabulary):
    docs_df = with_conflicting_columns(make_texts_df(spark, ["hi"]), "token_ids")
    row = bpe.round_trip(docs_df, vocabulary).first()
    assert (row.decoded, row.token_ids, row["a.b"]) == ("hi", [5303], {1: "a.b"})
    assert bpe.round_trip(docs_df.limit(0), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_texts_df(spark, []), corpus.tokenizer_path(corpus.WORD_TOKENIZER)
        )
