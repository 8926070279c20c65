import hashlib
from collections import Counter

import corpus_pipeline
from coursemill.llm.corpus import read_table
from coursemill.sources.folders import materialize
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, sample_documents):
    clean_docs = [doc for doc in sample_documents if doc["n_chars"] > 200]
    # Synthetic rows: edge-case texts, a language absent from the corpus, and a very long text.
    long_text = " ".join(doc["text"] for doc in clean_docs[:200:4])
    texts = [*EDGE_CASE_TEXTS, "погода на севере холодная " * 9, long_text]
    synthetic_docs = [{"doc_id": -n, "text": text} for n, text in enumerate(texts, 1)]
    docs_df = with_conflicting_columns(
        make_df(
            spark, DOCUMENTS_SCHEMA, sample_documents + synthetic_docs + clean_docs[:3]
        ),
        "score",
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    filtered, deduplicated, mixed, encoded = (df.collect() for df in stage_dfs[1:])
    text_by_id = {row.doc_id: row.text for row in filtered}
    assert {doc["doc_id"] for doc in clean_docs} <= set(text_by_id)
    assert not {-1, -2, -3, 1 - len(texts)} & set(text_by_id)
    canonical_ids = [
        doc_id
        for doc_id, *_, is_canonical in brute_force_clusters(text_by_id, 5, 80)
        if is_canonical
    ]
    assert sorted(row.doc_id for row in deduplicated) == canonical_ids

    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(copy_counts) <= set(canonical_ids) and set(copy_counts.values()) == {
        1,
        2,
    }
    words_in, words_out = (
        sum(len(row.text.split()) for row in rows) for rows in (deduplicated, mixed)
    )
    assert 1.45 < words_out / words_in < 1.55
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path, sample_corpus):
    empty_df = read_table(spark, sample_corpus, "documents").limit(0)
    empty_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and result_df.isEmpty()
