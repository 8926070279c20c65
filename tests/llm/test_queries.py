"""Test all built-in jobs on empty and synthetic corpora (nulls, duplicates, column conflicts)."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from coursemill.cli import get_all_jobs, main
from coursemill.llm import queries
from coursemill.llm.statements import load_statement
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df

JOBS = get_all_jobs([queries])
TABLES = {
    "documents": (
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        (0, "Under the MIT License", "en", "web", -1),
    ),
    "embeddings": ("vec_id bigint, embedding array<float>", (0, [0.5, -3e38])),
    "pages": (
        "page_id bigint, url string",
        (0, "http://a.com/de/99999999999999999999"),
    ),
    "labels": ("doc_id bigint, quality int, toxic int", (0, 1, 1)),
}
CONFLICTING_COLUMNS = "size shard slot rank score held_out weight matches host rule kept decoded vector".split()

# Each input has two duplicate rows, one null variant per column, and one row with a different id.
EXPECTED_ROW_COUNTS = dict.fromkeys(JOBS, 8) | {
    "url_verdicts": 5,
    "quantised_top_products": 1,
    "embedding_neighbours": 1,
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def results(request, spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp(request.param)
    has_edge_cases = request.param == "odd"
    for name, (schema, row) in TABLES.items():
        rows_with_null = [(*row[:i], None, *row[i + 1 :]) for i in range(len(row))]
        df = make_df(
            spark,
            schema,
            [row, row, *rows_with_null, (1, *row[1:])] if has_edge_cases else [],
        )
        with_conflicting_columns(df, *CONFLICTING_COLUMNS).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )

    def run_job(name: str) -> list:
        return JOBS[name](spark, str(corpus_dir)).collect()

    with ThreadPoolExecutor(5) as pool:
        return has_edge_cases, {name: pool.submit(run_job, name) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_expected_row_count(results, name):
    has_edge_cases, futures = results
    assert len(futures[name].result()) == (
        EXPECTED_ROW_COUNTS[name] if has_edge_cases else 0
    )


@pytest.mark.parametrize("name", ["quantised_top_products", "duplicate_groups"])
def test_exact_jobs_match_reference_sql(spark, sample_corpus, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_corpus}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(load_statement(name)).to_arrow_table()
    assert_same_rows(JOBS[name](spark, sample_corpus), expected)


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"], [queries])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
