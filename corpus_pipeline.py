"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, exact deduplication, near deduplication, substring deduplication and packing. Each
stage is written as Parquet to the shared directory and read back, so losing an executor only affects the current stage.

Every stage accepts null, empty and very long texts, duplicate rows, extra columns and empty input; see each operator's
docstring for how they are handled. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskspark.llm.exact_dedup import drop_exact_copies
from riskspark.llm.frames import materialize_result, read_table
from riskspark.llm.near_dedup import drop_near_duplicates
from riskspark.llm.packing import pack_documents
from riskspark.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, fit_toxicity
from riskspark.llm.substring_dedup import remove_duplicate_substrings
from riskspark.llm.tokenizing import resolve_tokenizer_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return fit_toxicity(spark, docs, sf_dir).drop_toxic(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document. Keeps all rows and recomputes ``n_chars`` if present."""
    deduped = remove_duplicate_substrings(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs, packed into sequences of at most 4,096 tokens."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
