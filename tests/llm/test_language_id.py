import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursemill.llm import corpus, language_id, queries
from coursemill.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    fit_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

ENGLISH = "the weather in the north is cold and the people there like to stay at home"
GERMAN = (
    "das Wetter im Norden ist kalt und die Leute dort bleiben gern für sich zu Hause"
)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [(ENGLISH, "en")] * 2 + [
        (GERMAN, "de"),
        (None, "fr"),
        ("1", "es"),
        ("x", None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, "text string, lang string", rows), "draw"
        )
    )


@settings(deadline=None)
@given(
    st.text("abc ", min_size=1, max_size=60), st.text("abcé ", min_size=1, max_size=60)
)
def test_phrase_count_matches_greedy_longest_match_parse(reference, text):
    reference, text, expected = reference.encode(), text.encode() * 20, 0
    for offset in range(0, len(text), language_id.SEGMENT_BYTES):
        remaining = text[offset : offset + language_id.SEGMENT_BYTES]
        while remaining:
            match_length = max(
                (n for n in range(1, 61) if remaining[:n] in reference), default=1
            )
            remaining, expected = remaining[match_length:], expected + 1
    assert language_id.count_phrases(
        [text], [language_id.build_phrase_parser(reference)]
    ) == [[expected]]


def test_identifies_held_out_documents_without_label_leakage(
    spark, tmp_path, sample_corpus, sample_documents
):
    rows = sorted(queries.document_languages(spark, sample_corpus).collect())
    is_correct = [
        r.lang_pred == doc["lang"]
        for r, doc in zip(rows, sample_documents)
        if r.held_out
    ]
    assert len(is_correct) > len(rows) / 4 and sum(is_correct) > 0.97 * len(is_correct)

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    corpus.read_table(spark, sample_corpus, "documents").withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    ).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.document_languages(spark, str(tmp_path)).collect()) == rows


def test_edge_case_texts_get_known_or_undetermined_language(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 😀 \u0301",
        f"{ENGLISH} " * 50 + f"{GERMAN} " * 20_000,
    ]
    docs_df = with_conflicting_columns(make_texts_df(spark, texts), "score")
    rows = sorted(identify_languages(docs_df, model).drop("text").collect())
    assert set(model.references) == {"de", "en"}
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [
        0,
        1,
        2,
        len(EDGE_CASE_TEXTS),
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (rows[-1].lang_pred, rows[-1].score) == ("de", 1)
    assert identify_languages(docs_df.limit(0), model).isEmpty()


def test_fit_covers_every_label_and_samples_each_independently(spark):
    # Synthetic languages: one common language and 300 with a single text each.
    common_rows = [
        (" ".join(random_words(20, seed)), "common") for seed in range(300, 500)
    ]
    rare_rows = [
        (" ".join(random_words(20, seed)), f"rare{seed}") for seed in range(300)
    ]
    schema = "text string, lang string"
    model = fit_language_model(make_df(spark, schema, common_rows + rare_rows))
    common_only_model = fit_language_model(make_df(spark, schema, common_rows))
    assert len(model.references) == 301
    assert model.references["common"] == common_only_model.references["common"]
    predictions = identify_languages(make_df(spark, schema, rare_rows), model).collect()
    assert all(row.lang_pred == row.lang for row in predictions)


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel({"b": ENGLISH.encode(), "a": ENGLISH.encode()})
    row = identify_languages(make_texts_df(spark, [ENGLISH]), tied_model).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_filter_drops_texts_not_in_known_language(spark, model):
    texts = [
        "The people like the cold weather.",
        "погода на севере холодная",
        "1234",
        None,
        GERMAN,
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, texts), "score", "lang_pred"
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(collect_rows(filtered_df.select("doc_id"))) == [(0,), (4,)]


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_filter_drops_unknown_language_in_known_script(spark, sample_corpus, left_out):
    docs_df = corpus.read_table(spark, sample_corpus, "documents").filter(
        "n_chars > 200"
    )
    is_unknown_lang = F.col("lang") == left_out
    train_df = docs_df.filter(~is_unknown_lang)
    unknown_lang_df = docs_df.filter(is_unknown_lang)
    model = fit_language_model(train_df)
    assert (
        filter_by_language_score(unknown_lang_df, model).count()
        < 0.05 * unknown_lang_df.count()
    )
    assert filter_by_language_score(train_df, model).count() == train_df.count()


def test_filter_drops_shuffled_text_and_keeps_bilingual_text(
    spark, sample_corpus, sample_documents
):
    docs_df = corpus.read_table(spark, sample_corpus, "documents")
    held_out_docs = [
        doc for doc in sample_documents if doc["doc_id"] % 2 and doc["n_chars"] > 400
    ]
    english, spanish = (
        [doc["text"][:400] for doc in held_out_docs if doc["lang"] == lang][:10]
        for lang in ("en", "es")
    )
    bilingual = [f"{en_text} {es_text}" for en_text, es_text in zip(english, spanish)]
    # Synthetic test data: texts deliberately corrupted by shuffling their characters.
    shuffled = ["".join(random.Random(0).sample(text, len(text))) for text in english]
    model = fit_language_model(docs_df.filter("doc_id % 2 = 0"))
    filtered_df = filter_by_language_score(
        make_texts_df(spark, bilingual + shuffled), model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(10))


def test_empty_model_predicts_undetermined_and_keeps_texts_with_words(spark):
    empty_model = fit_language_model(make_df(spark, "text string, lang string", []))
    docs_df = make_texts_df(spark, ["words", "1"])
    assert [
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    ] == ["und", "und"]
    assert collect_rows(filter_by_language_score(docs_df, empty_model)) == [
        (0, "words")
    ]
