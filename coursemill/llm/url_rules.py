"""URL filtering with association rules mined from labelled URLs by FP-growth.

Each URL is tokenized into the set of words in its host, path and query. A rule is an itemset that
is frequent among unwanted URLs and rare among the others. Rules are matched through an inverted
index keyed by each rule's rarest token. Manual overrides take precedence.

FP-growth's conditional pattern bases are stored as DataFrames, and each pass extends all prefixes
by one token. This prunes a branch as soon as it cannot contain a minimal rule. Enumerating all
frequent itemsets first would generate every subset of a long, frequent URL.
"""

import math
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.sources.folders import Scratch, materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the text from the first '://' to '/', '?' or '#', lowercasing A-Z; empty if none."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to '?' or '#'; empty if there is no host."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct words in order, prefixed with their component, e.g. 'host:casino'."""

    def tokenize_part(group: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_confidence: float = 0.9,
    min_support: float = 0.002,
    min_count: int = 8,
    url_column: str = "url",
    label_column: str = "unwanted",
) -> DataFrame:
    """Mine blocking rules from all labelled URLs as `tokens`, `confidence`, `support`, `rarest`.

    A rule must match at least `min_count` unwanted URLs, making up at least `min_support` of all
    URLs, and must be minimal (no proper subset is a rule). All such rules are found, without
    truncating URLs. Cost scales with the frequent itemsets where each token excludes a clean URL.

    Rows with a null URL or label are ignored. URLs are deduplicated and count as unwanted if a
    strict majority of their labels say so. Returns no rules if there are too few labels.
    """
    majority_labels = (
        labelled_urls.select(F.col(url_column), F.col(label_column).cast("int"))
        .toDF("url", "bad")
        .dropna()
        .groupBy("url")
        .agg((F.avg("bad") > 0.5).alias("bad"))
    )
    with Scratch(labelled_urls.sparkSession, "baskets") as scratch:
        urls = scratch.keep(
            majority_labels.select(
                F.unhex(F.md5("url")).alias("key"),
                tokenize_url(F.col("url")).alias("tokens"),
                F.col("bad").cast("bigint").alias("bad"),
                (~F.col("bad")).cast("bigint").alias("clean"),
            )
        )
        n_urls = urls.count()
        is_frequent = F.col("bad") >= max(min_count, math.ceil(min_support * n_urls), 1)
        confidence = F.col("bad") / (F.col("bad") + F.col("clean"))

        url_tokens = urls.select(
            "key", F.explode("tokens").alias("token"), "bad", "clean"
        )
        items = scratch.keep(_find_frequent_items(url_tokens, is_frequent))
        itemsets = _grow_itemsets(
            _build_baskets(url_tokens, items),
            is_frequent,
            confidence >= min_confidence,
            scratch,
        )
        rules = scratch.keep(itemsets.withColumn("rarest", F.col("tokens")[0]))
        matches = _match_rules(rules.select(F.col("tokens").alias("present")), rules)
        non_minimal = matches.filter("tokens != present").select(
            F.col("present").alias("tokens")
        )
        return materialize(
            _expand_rules(rules.join(non_minimal, "tokens", "left_anti"), items).select(
                F.sort_array("choice").alias("tokens"),
                confidence.alias("confidence"),
                (F.col("bad") / n_urls).alias("support"),
                F.col("choice")[0].alias("rarest"),
            )
        )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    overrides: Mapping[str, str] | None = None,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `mined_rule`, `confidence` and `verdict` (allow or block).

    `overrides` is a small mapping of 'host/path' prefixes to verdicts. Each matches its host and
    all subdomains; the longest match sets `rule` and the verdict. If none matches, a URL is blocked
    if it contains all tokens of a mined rule. `mined_rule` is the highest-confidence match, with
    ties broken by support and then by tokens, both descending.

    A null URL, or one without '://', has an empty host and path and is allowed. URLs are never
    truncated for matching. All rows are preserved, including duplicates. Existing columns with the
    names above are overwritten, and empty input produces empty output.
    """
    url = F.col("url")
    keyed_df = pages.select(F.struct("*").alias("row"), F.col(url_column).alias("url"))
    best_matches = (
        _match_rules(keyed_df.select("url", tokenize_url(url).alias("present")), rules)
        .groupBy("url")
        .agg(F.max(F.struct("confidence", "support", "tokens")).alias("mined"))
    )
    joined_df = (
        skew_safe_join(keyed_df, best_matches, "url")
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("override", _match_override(overrides or {}))
    )
    mined_verdict = F.when(F.isnull("mined"), "allow").otherwise("block")
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("override.rule"),
        "mined_rule": F.array_join("mined.tokens", " "),
        "confidence": F.col("mined.confidence"),
        "verdict": F.coalesce("override.verdict", mined_verdict),
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return joined_df.select(row.alias("row")).select("row.*")


def _sum_label_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("bad", "clean")]


def _find_frequent_items(url_tokens: DataFrame, is_frequent: Column) -> DataFrame:
    """Find frequent tokens, merging those that occur in exactly the same URLs into one `item`.

    `twins` lists the equivalent tokens. URL sets are compared by counts and a 128-bit fingerprint.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "key")).alias(salt)
        for salt in ("high", "low")
    ]
    return (
        url_tokens.groupBy("token")
        .agg(*_sum_label_counts(), *hashes)
        .filter(is_frequent)
        .groupBy("bad", "clean", "high", "low")
        .agg(F.min("token").alias("item"), F.collect_list("token").alias("twins"))
        .select("item", "twins")
    )


def _build_baskets(url_tokens: DataFrame, items: DataFrame) -> DataFrame:
    """Collect each URL's frequent items into a sorted `items` array."""
    return (
        skew_safe_join(
            url_tokens.withColumnRenamed("token", "item"),
            items.select("item"),
            "item",
            "left_semi",
        )
        .groupBy("key", "bad", "clean")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )


def _grow_itemsets(
    baskets: DataFrame, is_frequent: Column, is_confident: Column, scratch: Scratch
) -> DataFrame:
    """Return frequent, confident itemsets as `tokens` (rarest first), including all minimal ones.

    An item is pruned from a prefix's pattern base if together they are infrequent or already a
    rule, or if it excludes no clean URL, since any rule with both is as confident without the item.
    """
    itemset_dfs = []
    bases = baskets.withColumns(
        {
            "prefix": F.array().cast("array<string>"),
            "prefix_clean": F.lit(None).cast("bigint"),
        }
    )
    itemset = F.array_append("prefix", F.col("item"))
    frequency_key = F.struct((F.col("bad") + F.col("clean")).alias("n_urls"), "item")
    while True:
        bases = scratch.keep(
            bases.groupBy("prefix", "prefix_clean", "items").agg(*_sum_label_counts())
        )
        counts = scratch.keep(
            bases.withColumn("item", F.explode("items"))
            .groupBy("prefix", "prefix_clean", "item")
            .agg(*_sum_label_counts())
            .filter(is_frequent & ~F.col("clean").eqNullSafe(F.col("prefix_clean")))
        )
        itemset_dfs.append(
            counts.filter(is_confident).select(itemset.alias("tokens"), "bad", "clean")
        )
        candidates = counts.filter(~is_confident)
        item_orders = (
            candidates.groupBy("prefix")
            .agg(F.sort_array(F.collect_list(frequency_key))["item"].alias("order"))
            .filter(F.size("order") > 1)
        )
        if item_orders.isEmpty():
            return union_by_name(*itemset_dfs)
        branches = (
            skew_safe_join(bases, item_orders, "prefix", "inner")
            .select(
                "prefix",
                "bad",
                "clean",
                F.array_intersect("order", "items").alias("items"),
            )
            .select("*", F.posexplode("items").alias("place", "item"))
            .withColumn("items", F.slice("items", F.col("place") + 2, F.size("items")))
            .filter(F.size("items") > 0)
        )
        clean_counts = candidates.select(
            "prefix", "item", F.col("clean").alias("prefix_clean")
        )
        bases = skew_safe_join(
            branches, clean_counts, ["prefix", "item"], "inner"
        ).withColumn("prefix", itemset)


def _expand_rules(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each rule into one `choice` per combination of equivalent tokens, in item order."""

    def extend_combinations(acc: Column, equivalent_tokens: Column) -> Column:
        def append_each_token(combination: Column) -> Column:
            return F.transform(
                equivalent_tokens, lambda token: F.array_append(combination, token)
            )

        return F.flatten(F.transform(acc, append_each_token))

    combinations = F.aggregate(
        "twins", F.array(F.array()).cast("array<array<string>>"), extend_combinations
    )
    rule_items = rules.select("*", F.posexplode("tokens").alias("place", "item"))
    return (
        skew_safe_join(rule_items, items, "item", "inner")
        .groupBy("tokens", "bad", "clean")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "twins")))["twins"].alias(
                "twins"
            )
        )
        .select(F.explode(combinations).alias("choice"), "bad", "clean")
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's `present` array."""
    candidates = df.withColumn("rarest", F.explode_outer("present")).join(
        F.broadcast(rules), "rarest"
    )
    return candidates.filter(F.size(F.array_except("tokens", "present")) == 0)


def _match_override(overrides: Mapping[str, str]) -> Column:
    """Return the longest override matching the `host` and `path` columns, with its verdict."""
    cases = []
    for rule in sorted(overrides, key=lambda rule: (-len(rule), rule)):
        host, slash, path = rule.partition("/")
        matches_host = F.concat(F.lit("."), "host").endswith(f".{host}")
        result = F.struct(
            F.lit(rule).alias("rule"), F.lit(overrides[rule]).alias("verdict")
        )
        cases.append(
            F.when(matches_host & F.col("path").startswith(slash + path), result)
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))
