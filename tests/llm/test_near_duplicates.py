import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from coursemill.llm import frames, queries
from coursemill.llm.minhash import Similarity
from coursemill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, settings


def brute_force_clusters(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        offsets = range(max(len(words) - shingle_size + 1, 1 if words else 0))
        shingles[doc_id] = {
            tuple(words[offset : offset + shingle_size]) for offset in offsets
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    labels = {doc_id: doc_id for doc_id in shingles}
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    for (a, b), n_shared in overlaps.items():
        if 100 * n_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def test_sample_corpus_groups_match_brute_force(spark, sample_corpus, sample_documents):
    expected = brute_force_clusters(
        {doc["doc_id"]: doc["text"] for doc in sample_documents}, 3, 85
    )
    assert (
        sorted(collect_rows(queries.duplicate_groups(spark, sample_corpus))) == expected
    )


def test_large_groups_near_threshold_match_brute_force(spark, at_scale, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    rng, texts = random.Random(0), []
    for seed in range(2):
        versions = [random_words(100, seed)]
        for step in range(150):
            words = list(rng.choice(versions[: 1 + step // 2]))
            for _ in range(rng.choice((1, 2, 2, 3))):
                words[rng.randrange(100)] = f"edit{step}"
            versions.append(words)
        texts += map(" ".join, versions)
    expected = brute_force_clusters(dict(enumerate(texts)), 5, 80)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 150
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        groups_df = find_near_duplicate_groups(make_texts_df(spark, texts), tile_size=8)
        assert sorted(collect_rows(groups_df)) == expected


def test_handles_edge_case_texts_long_texts_and_threshold_boundary(spark):
    words = random_words(104)
    long_doc_words = random_words(150_000, 1)
    texts = [*EDGE_CASE_TEXTS, None, "PLAIN\twords,\n twice.", "É", "é", "a b", "b a"]
    texts += map(" ".join, (words, words[:84], words[21:]))
    texts += map(
        " ".join,
        (
            long_doc_words,
            long_doc_words[1000:],
            long_doc_words[:100_000] + random_words(50_000, 2),
        ),
    )
    actual = sorted(
        collect_rows(
            find_near_duplicate_groups(
                with_conflicting_columns(make_texts_df(spark, texts), "kept")
            )
        )
    )
    assert actual == brute_force_clusters(dict(enumerate(texts)), 5, 80)
    assert [is_canonical for *_, is_canonical in actual[-6:]] == [
        True,
        False,
        True,
        True,
        False,
        True,
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_or_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "keeper", "stays"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_rows(deduplicated_df.select("doc_id", "text"))) == Counter(
        [(1, "a"), (2, "b"), (None, "c"), (3, None), (4, "")]
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_texts_df(spark, [])).isEmpty()


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_max_distance_always_share_a_key(chunk_errors):
    similarity = Similarity.jaccard(chunk_errors=chunk_errors)
    signature = np.random.default_rng(0).integers(
        1 << 16, size=similarity.n_hashes, dtype=np.uint16
    )
    # Mismatches spread evenly across chunks are the worst case for finding a shared key.
    interleaved_indices = (
        np.arange(similarity.n_hashes).reshape(similarity.n_chunks, -1).T.ravel()
    )
    for n_errors in (similarity.max_distance, similarity.max_distance + 1):
        perturbed = signature.copy()
        perturbed[interleaved_indices[:n_errors]] ^= 1
        shared_keys = np.intersect1d(*similarity.keys(np.array([signature, perturbed])))
        assert bool(len(shared_keys)) == (n_errors <= similarity.max_distance)
    assert similarity.miss_chance <= 1e-6
