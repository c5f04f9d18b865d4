"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import (
    bpe,
    contamination,
    credentials,
    imatch,
    jaccard,
    licenses,
    substrings,
    toxicity,
    urls,
)
from hazeline.llm.corpus import read_table

# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated 400-byte substrings, and hash the remaining content."""
    return substrings.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer()
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the labels of the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~toxicity.is_held_out())
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_documents(docs, model).select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", predicted
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong findings, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return credentials.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in credentials.STRONG_KINDS
        ),
        F.sha2(format_spans(filter_spans(*credentials.STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return imatch.compute_fingerprints(docs, imatch.build_lexicon(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard.find_similar_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, similarity=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the crawl policy, directly or through an alias."""
    return urls.classify_urls(
        read_table(spark, data_dir, "pages"), urls.build_rule_table(spark, URL_RULES)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, with the matching items and overlapping word count."""
    return contamination.build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
