"""Predefined jobs that run each operator over a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm import bpe
from coursemill.llm.corpus import (
    BYTE_TOKENIZER,
    DEFAULT_MIX_CONFIG,
    WORD_TOKENIZER,
    read_table,
    assign_round_robin_weights,
    token_digests,
    tokenizer_path,
)
from coursemill.llm.hilbert_shards import write_shards
from coursemill.llm.language_id import identify_languages, fit_language_model
from coursemill.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from coursemill.llm.licenses import scan_licenses
from coursemill.llm.minhash import Similarity
from coursemill.llm.mixing import mix_report
from coursemill.llm.near_duplicates import find_near_duplicate_groups
from coursemill.llm.pivot_search import build_pivot_index, top_inner_products
from coursemill.llm.projection_search import build_projection_index, nearest_neighbours
from coursemill.llm.token_files import read_documents, write_token_files
from coursemill.llm.url_rules import (
    extract_host,
    classify_urls,
    mine_rules,
    extract_path,
)
from coursemill.plans.joins import skew_safe_join
from coursemill.sources.folders import output_folder

# Manual overrides, which take precedence over mined rules.
URL_OVERRIDES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Words that label a host as unwanted for rule mining, whether or not its pages were reviewed.
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")


def quantised_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every twentieth embedding, quantised to steps of 1/64."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return top_inner_products(
        build_pivot_index(vectors), vectors.filter("vec_id % 20 = 0"), 20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allow or block, applying manual overrides before mined rules.

    A path that ends in a document id inherits that document's label: unwanted if it is toxic or
    low quality. Hosts containing any of BLOCKED_HOST_WORDS are also labelled unwanted.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    url = F.col("url")
    doc_labels = (
        read_table(spark, data_dir, "labels")
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("poor"))
    )
    doc_id = F.regexp_extract(extract_path(url), r"/(\d+)(?:/|\.\w+)?$", 1).try_cast(
        "bigint"
    )
    is_blocked = F.arrays_overlap(
        F.split(extract_host(url), "[^a-z]+"), F.lit(list(BLOCKED_HOST_WORDS))
    )
    labelled_urls = skew_safe_join(
        pages.withColumn("doc_id", doc_id), doc_labels, "doc_id"
    ).select("url", F.when(is_blocked, True).otherwise(F.col("poor")).alias("unwanted"))
    return classify_urls(pages, mine_rules(labelled_urls), URL_OVERRIDES).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write eight shards clustered by source, language and length, and list their documents.

    Null text is reported with the size and checksum of an empty string.
    """
    shards = write_shards(
        read_table(spark, data_dir, "documents"),
        f"{output_folder(spark, output_dir)}/shards",
        dimensions=("source", "lang", "n_chars"),
        n_shards=8,
        size_column="n_chars",
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    return shards.select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    folder = f"{output_folder(spark, output_dir)}/tokens"
    docs = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(docs, folder, tokenizer_file, end_id=1, by_word=True)
    return read_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate Euclidean neighbours of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_projection_index(vectors)
    return nearest_neighbours(index, vectors.filter("vec_id % 100 = 0"), 10)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with licenses matched by name (the base labels) or by notice text."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(LICENSE_NAMES)
    )
    scanned = scan_licenses(docs, LICENSE_NAMES + LICENSE_NOTICES).withColumn(
        "named", name_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"),
        F.array_max("named.first_word").alias("last_word"),
        format_labels(F.col("named")).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.col("coverage").alias("score"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    round_trip_df = bpe.round_trip(docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return round_trip_df.select("doc_id", *token_digests())


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, Similarity.jaccard(shingle_words=3, threshold=0.85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(1).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of 150% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mix_report(docs, assign_round_robin_weights(docs), DEFAULT_MIX_CONFIG)
