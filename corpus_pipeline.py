"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All stages except the
last filter rows and preserve the input schema. See each operator for how it handles null, empty and very long
texts, duplicate rows, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from quotelab.llm import bpe
from quotelab.llm.decontamination import find_leaks
from quotelab.llm.exact_copies import drop_exact_duplicates
from quotelab.llm.near_copies import find_near_duplicates
from quotelab.llm.quality import fit_quality_model, grade_quality
from quotelab.llm.queries import read_text_table, load_word_tokenizer
from quotelab.scaling.workspace import stage_to_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents using a model trained on the ``labels`` table."""
    model = fit_quality_model(docs, read_text_table(spark, sf_dir, "labels"))
    return (
        grade_quality(_wrap_row_in_struct(docs), model).filter("keep").select("row.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest, or the first on ties."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.75 on 5-word shingles)."""
    return find_near_duplicates(docs).keep_first(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the ``benchmark`` table."""
    leaks_df = find_leaks(
        _wrap_row_in_struct(docs), read_text_table(spark, sf_dir, "benchmark")
    )
    return leaks_df.filter(size("leaks") == 0).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each document. Null or empty text yields no tokens."""
    encoded_df = bpe.encode(docs, load_word_tokenizer())
    return encoded_df.select(
        "doc_id", size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_text_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all input columns, so that output columns cannot overwrite them."""
    return docs.select(struct("*").alias("row"), "text")
