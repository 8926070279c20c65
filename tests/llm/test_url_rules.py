import random
from itertools import combinations

import pytest

from coursemill.llm import queries
from coursemill.llm.url_rules import classify_urls, mine_rules
from tests.llm.support import random_words, uses_python_udf, with_conflicting_columns
from tests.support import make_df, read_rows, collect_rows

LABELLED_SCHEMA = "url string, unwanted boolean"
WORDS = ("free", "bonus", "news", "spins", "shop", "help")


@pytest.fixture(scope="module")
def examples() -> list[tuple[list[str], bool]]:
    """Return synthetic paths, labelled unwanted if they have 'spins' or both 'free' and 'bonus'."""
    rng = random.Random(0)
    paths = [rng.sample(WORDS, rng.randint(1, 3)) for _ in range(400)]
    return [
        (words, "spins" in words or {"free", "bonus"} <= set(words)) for words in paths
    ]


@pytest.fixture(scope="module")
def rules(spark, examples):
    rows = [
        (f"http://a.test/{'/'.join(path)}/{n}", unwanted)
        for n, (path, unwanted) in enumerate(examples)
    ]
    rows += [(None, True), ("http://a.test/news", None), *rows[:50]]
    return mine_rules(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows), "items", "bad")
    )


def test_rules_are_minimal_high_confidence_itemsets(rules, examples):
    expected = {}
    for itemset in (set(words) for n in (1, 2, 3) for words in combinations(WORDS, n)):
        labels = [unwanted for path, unwanted in examples if itemset <= set(path)]
        if sum(labels) >= max(8, 0.9 * len(labels)) and not any(
            existing < itemset for existing in expected
        ):
            expected[frozenset(itemset)] = (
                sum(labels) / len(labels),
                sum(labels) / len(examples),
            )
    assert len(expected) == 2
    assert {
        frozenset(token.removeprefix("path:") for token in rule.tokens): rule[1:3]
        for rule in rules.collect()
    } == expected


def test_overrides_take_precedence_over_mined_rules(spark, rules):
    long_path = "/" + "/".join(random_words(20_000)) + "/spins"
    cases = [
        (
            "ftp://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/spins", "example.org", "/ES/spins", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?q=/es/", "example.org", "", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("x\n://É.com/de/\n://b", "É.com", "/de/\n://b", "com/de/", "block"),
        ("http://b.net/Bonus-for-FREE", "b.net", "/Bonus-for-FREE", None, "block"),
        ("http://b.net/Bonus-for-FREE", "b.net", "/Bonus-for-FREE", None, "block"),
        ("http://bonus.net/free", "bonus.net", "/free", None, "allow"),
        ("http://b.net" + long_path, "b.net", long_path, None, "block"),
        ("example.org/es/spins", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_df(spark, "n int, url string", enumerate(case[0] for case in cases))
    classified_df = classify_urls(
        with_conflicting_columns(pages_df, "host", "mined"),
        rules,
        queries.URL_OVERRIDES,
    )
    actual = collect_rows(
        classified_df.select("n", "url", "host", "path", "rule", "verdict"), "n"
    )
    assert [row[1:] for row in actual] == cases
    assert "mined" in classified_df.columns and not uses_python_udf(classified_df)
    assert classify_urls(pages_df.limit(0), rules).isEmpty()


def test_frequent_long_url_does_not_cause_itemset_explosion(spark):
    path = "/".join(random_words(40))
    rows = [(f"http://a.test/{path}/{n}", True) for n in range(10)]
    rows += [(f"http://a.test/{n}", False) for n in range(100)]
    mined_rules = mine_rules(make_df(spark, LABELLED_SCHEMA, rows)).collect()
    assert {tuple(rule.tokens) for rule in mined_rules} == {
        (f"path:{w}",) for w in path.split("/")
    }


def mine_rules_from_paths(
    spark, paths: list[tuple[list[str], bool]]
) -> dict[frozenset, tuple]:
    """Return the confidence and support of each rule mined from URLs built from these paths."""
    rows = [
        (f"http://a.test/{'/'.join(path)}/{n}", unwanted)
        for n, (path, unwanted) in enumerate(paths)
    ]
    return {
        frozenset(token.removeprefix("path:") for token in rule.tokens): rule[1:3]
        for rule in mine_rules(make_df(spark, LABELLED_SCHEMA, rows)).collect()
    }


def test_rule_combines_distant_tokens(spark):
    # Synthetic URLs with 40 words between the host and the query string.
    slug = "-".join(random_words(40))
    rows = [
        (f"http://{host}.test/{slug}/{n}?{query}", (host, query) == ("forum", "bonus"))
        for host in ("forum", "shop")
        for query in ("bonus", "help")
        for n in range(10)
    ]
    labelled_df = make_df(spark, LABELLED_SCHEMA, rows)
    rules_df = mine_rules(labelled_df)
    assert [rule[:3] for rule in rules_df.collect()] == [
        (["host:forum", "query:bonus"], 1, 0.25)
    ]
    classified_rows = classify_urls(labelled_df, rules_df).collect()
    assert all((row.verdict == "block") == row.unwanted for row in classified_rows)


def test_clean_urls_lower_rule_confidence_regardless_of_token_distance(spark):
    slug = random_words(40)
    paths = [
        (["free", "bonus"], True),
        (["free", *slug, "bonus"], False),
        (slug, True),
    ] * 10
    paths += [([word], False) for word in slug]
    assert mine_rules_from_paths(spark, paths) == {}


def test_long_url_rules_match_brute_force(spark):
    rng = random.Random(1)
    words = [*"abcdefghijkl", "twin"]
    sampled_paths = [rng.sample(words[:-1], rng.randint(3, 12)) for _ in range(120)]
    paths = [
        (path + ["twin"] * ("a" in path), set("abc") <= set(path) or rng.random() < 0.3)
        for path in sampled_paths
    ]
    expected = {}
    for rule in (
        frozenset(rule) for n in range(1, 14) for rule in combinations(words, n)
    ):
        labels = [unwanted for path, unwanted in paths if rule.issubset(path)]
        if sum(labels) >= 8 and sum(labels) / len(labels) >= 0.9:
            if not any(existing < rule for existing in expected):
                expected[rule] = (sum(labels) / len(labels), sum(labels) / len(paths))
    assert any("twin" in rule for rule in expected) and max(map(len, expected)) > 3
    assert mine_rules_from_paths(spark, paths) == expected


def test_empty_training_data_produces_no_rules(spark):
    empty_rules_df = mine_rules(make_df(spark, LABELLED_SCHEMA, []))
    assert (
        classify_urls(make_df(spark, "url string", [("http://a/",)]), empty_rules_df)
        .first()
        .verdict
        == "allow"
    )


def test_classifies_every_sample_page(spark, sample_corpus):
    rows = queries.url_verdicts(spark, sample_corpus).collect()
    pages = read_rows(sample_corpus, "pages")
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in pages
    )
    for row in rows:
        mined_verdict = "block" if row.mined_rule else "allow"
        assert row.verdict == queries.URL_OVERRIDES.get(row.rule, mined_verdict)
