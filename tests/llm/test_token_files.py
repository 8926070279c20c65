import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from coursemill.llm import corpus, queries
from coursemill.llm.token_files import read_documents, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return corpus.tokenizer_path(corpus.WORD_TOKENIZER)


def expected_documents(
    tokenizer_path: str, docs: list[tuple], end_id: int = 1
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for _, text in docs
    )
    id_lists = [[*encoding.ids, end_id] for encoding in encodings]
    offsets = accumulate(map(len, id_lists), initial=0)
    return [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), offset, ids in zip(docs, offsets, id_lists)
    ]


def collect_in_file_order(docs_df) -> list[tuple]:
    return sorted(collect_rows(docs_df), key=lambda row: row[1])


def test_sample_corpus_reads_back_in_id_order(
    spark, sample_corpus, sample_documents, vocabulary
):
    expected = expected_documents(
        vocabulary, [(d["doc_id"], d["text"]) for d in sample_documents]
    )
    assert collect_in_file_order(queries.stored_tokens(spark, sample_corpus)) == [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected
    ]


@pytest.mark.parametrize(("by_word", "end_id"), [(True, 1), (False, 70_000)])
def test_round_trips_edge_case_rows(spark, tmp_path, vocabulary, by_word, end_id):
    long_text = " ".join(random_words(50_000))
    docs = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "twice")] * 2,
        (2**62, long_text),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", docs[::-1]), "number", "frame"
    )
    manifest_df = write_token_files(
        docs_df,
        str(tmp_path),
        vocabulary,
        end_id,
        by_word=by_word,
        documents_per_file=4,
    )
    assert manifest_df.count() == 4
    actual = collect_in_file_order(read_documents(spark, str(tmp_path)))
    assert actual == expected_documents(vocabulary, docs, end_id)


@pytest.mark.parametrize("name", [corpus.WORD_TOKENIZER, corpus.BYTE_TOKENIZER])
def test_tokenizing_by_word_preserves_token_ids(spark, tmp_path, name):
    rng = random.Random(0)
    tokenizer_path = corpus.tokenizer_path(name)
    fragments = [
        *"    \n\t'stlaaΣ1..,,!é\u0301\u00a0\u2003\x85—",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    write_token_files(
        make_texts_df(spark, texts).coalesce(1),
        str(tmp_path),
        tokenizer_path,
        1,
        by_word=True,
    )
    actual = collect_in_file_order(read_documents(spark, str(tmp_path)))
    assert actual == expected_documents(tokenizer_path, list(enumerate(texts)))


def test_reads_only_requested_frames_and_detects_corruption(
    spark, tmp_path, vocabulary
):
    texts = [" ".join(random_words(40, seed)) for seed in range(12)]
    output_dir = str(tmp_path)
    expected = expected_documents(vocabulary, list(enumerate(texts)))
    write_token_files(
        make_texts_df(spark, texts), output_dir, vocabulary, 1, documents_per_file=6
    )
    first_file = min(tmp_path.glob("*.zst"))
    with zstandard.ZstdDecompressor().stream_reader(
        first_file.read_bytes()
    ) as zstd_reader:
        token_bytes = (
            np.frombuffer(zstd_reader.readall(), "<u2").astype("<u4").tobytes()
        )
    assert token_bytes == b"".join(row[3] for row in expected[:6])

    # Deliberately corrupt the first document's frame.
    data = bytearray(first_file.read_bytes())
    data[30] ^= 1
    first_file.write_bytes(data)
    requested_ids_df = make_df(
        spark, "doc_id bigint", [(3,), (3,), (11,), (-5,), (99,), (None,)]
    )
    assert collect_in_file_order(
        read_documents(spark, output_dir, requested_ids_df)
    ) == [expected[3], expected[11]]
    with pytest.raises(PythonException, match="Frame 0 is damaged"):
        read_documents(spark, output_dir).collect()


def test_ignores_files_from_failed_attempts(spark, tmp_path, vocabulary):
    (tmp_path / "tokens-000000-failed.zst").write_bytes(b"half")
    write_token_files(make_texts_df(spark, ["a"]), str(tmp_path), vocabulary, 1)
    assert read_documents(spark, str(tmp_path)).count() == 1


def test_empty_table(spark, tmp_path, vocabulary):
    assert write_token_files(
        make_texts_df(spark, []), str(tmp_path), vocabulary, 1
    ).isEmpty()
    assert read_documents(spark, str(tmp_path)).isEmpty()
    assert read_documents(spark, str(tmp_path), spark.range(3)).isEmpty()
