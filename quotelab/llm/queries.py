"""Predefined queries over the text tables in a data directory. Each takes a SparkSession and the directory path."""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    sha2,
    size,
    when,
    zeroifnull,
)

from quotelab.llm import (
    bpe,
    decontamination,
    deobfuscation,
    exact_copies,
    language_id,
    near_copies,
    quality,
    similar_lines,
    toxicity,
    url_filter,
)
from quotelab.llm.url_filter import UrlRule
from quotelab.sources.filesystem import escape_glob

VOCABULARY_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7

# Manually curated allow and block rules for domains and path prefixes.
SITE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Host names that suggest gambling, drug sales, adult content, advertising or spam. Any site rule overrides them.
BLOCKED_HOST_PATTERNS = (
    "*casino*",
    "*poker*",
    "*-bets.*",
    "*pills*",
    "*porn*",
    "adult-*",
    "ads.*",
    "ads-*",
    "spam-*",
)


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB SQL that defines a query's expected result. Only queries expressible in plain SQL have one."""
    return (
        resources.files(__package__)
        .joinpath(f"sql/{query_name}.sql")
        .read_text("utf-8")
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> bpe.BpeTokenizer:
    """Load the BPE tokenizer with end-of-word markers from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.BpeTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Flag the holdout set: the third of the documents whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and return the matching item ids and maximum overlap."""
    documents, benchmark = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        zeroifnull(array_max("leaks.overlap")).alias("overlap"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    deduplicated = similar_lines.remove_similar_lines(
        read_text_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_lines", size("removed_lines").alias("n_removed"), "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic after deobfuscating its text."""
    documents, labels = (
        read_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    deobfuscator = deobfuscation.fit_deobfuscator(documents)
    model = toxicity.fit_toxicity_model(
        documents, labels.filter(~is_held_out()), deobfuscator
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", is_held_out(), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag documents that fit the predicted language poorly."""
    documents = read_text_table(spark, data_dir, "documents")
    models = language_id.fit_language_models(documents.filter(~is_held_out()))
    predictions = language_id.identify_languages(documents, models)
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "rejected", "cross_entropy"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of at least 0.75 on 5-word shingles."""
    return near_copies.find_near_duplicates(
        read_text_table(spark, data_dir, "documents")
    ).components()


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality grade and whether it passes the quality filter."""
    documents, labels = (
        read_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(documents, labels.filter(~is_held_out()))
    return quality.grade_quality(documents, model).select(
        "doc_id", "keep", "expected_grade", "tail_probability"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_word_tokenizer()
    return bpe.decode(
        bpe.encode(read_text_table(spark, data_dir, "documents"), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. ``rule`` is the deciding site rule; if none matches, ``host_pattern`` may block it."""
    rules = (
        *SITE_RULES,
        *(UrlRule("block", host, priority=-1) for host in BLOCKED_HOST_PATTERNS),
    )
    is_site_rule = col("rule").isin([rule.name for rule in SITE_RULES])
    return url_filter.apply_url_rules(
        read_text_table(spark, data_dir, "pages"), rules
    ).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("host_pattern"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical except for whitespace, and identify the one to keep in each group."""
    return exact_copies.group_exact_duplicates(
        read_text_table(spark, data_dir, "documents")
    )
