"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. The first stage drops documents whose text is
null or has no words, and the third drops duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common.tables import (
    read_table,
    limit_arrow_batch_size,
    materialize_and_cleanup,
)
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.line_templates import drop_recurring_lines
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from rollbook.llm.quality import drop_low_quality
from rollbook.plans.lineage import release

# Larger Arrow batches tokenize faster, but executors have less free memory after the earlier stages.
TOKENIZER_MEGABYTES = 16


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each shared line only in the first document.

    Drops documents left blank as a result, and recomputes ``n_chars`` where the text changed.
    """
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    with limit_arrow_batch_size(spark):
        cleaned_df = drop_recurring_lines(
            docs.select("doc_id", "text", row_without_text), min_documents=2
        )
    is_changed = F.size("dropped_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        cleaned_df.filter(~is_changed | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split the documents, returning each piece's token ids and position in a packed sequence."""
    with limit_arrow_batch_size(spark, TOKENIZER_MEGABYTES):
        return assign_pieces_to_sequences(tokenize_and_split(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
