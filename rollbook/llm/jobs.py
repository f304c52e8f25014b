"""Jobs that run each operator on a full input table and return a compact row per document.

The input folder contains ``documents.parquet`` and, for the jobs that need them, ``benchmark.parquet``,
``pages.parquet`` and ``conversations.parquet``. Long outputs are replaced with digests so that two runs
can be compared cheaply.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import quality, secret_scan
from rollbook.llm.archives.reader import read_packages, resolve_revisits
from rollbook.llm.archives.writer import write_packages
from rollbook.llm.chat_template import extract_loss_text, parse_conversation
from rollbook.llm.common.tables import read_table, materialize_and_cleanup
from rollbook.llm.decontamination import find_contamination
from rollbook.llm.line_templates import drop_recurring_lines
from rollbook.llm.near_duplicates import Likeness, assign_duplicate_classes
from rollbook.llm.ngrams.model import fit_and_score
from rollbook.llm.packing import (
    END_ID,
    SEQUENCE_TOKENS,
    tokenize_and_split,
    assign_pieces_to_sequences,
)
from rollbook.llm.pii import patterns
from rollbook.llm.pii.detector import Detector, find_personal_data
from rollbook.llm.pii.examples import generate_training_examples
from rollbook.llm.reply_trees import format_reply_trees, turns_to_messages
from rollbook.plans.lineage import new_scratch_path
from rollbook.sources.database import Folder


def benchmark_overlap(
    spark: SparkSession, folder: Folder, window_words: int = 10
) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarize the matched items."""
    annotated = find_contamination(
        _read_documents(spark, folder),
        read_table(spark, folder, "benchmark"),
        window_words,
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report the PII spans in each document. The counts and digest cover only matches of the strict rules."""
    annotated = find_personal_data(
        _read_documents(spark, folder), Detector.fit(generate_training_examples(spark))
    )
    rule_kinds = [rule.kind for rule in patterns.RULES]
    return _build_span_report(
        annotated,
        "personal_data",
        rule_kinds,
        lambda span: [_kind_position(span, patterns.KINDS), span["start"]],
    )


def deduplicated_lines(
    spark: SparkSession, folder: Folder, min_documents: int = 2
) -> DataFrame:
    """Remove lines from each document whose template also appears in an earlier document."""
    cleaned = drop_recurring_lines(_read_documents(spark, folder), min_documents)
    return cleaned.select(
        "doc_id", "text", _count("dropped_lines").alias("n_dropped_lines")
    )


def packed_pieces(
    spark: SparkSession,
    folder: Folder,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack the documents into token sequences and return each piece's sequence assignment."""
    pieces = tokenize_and_split(
        _read_documents(spark, folder), tokenizer, capacity, end_id
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity
    )


def archived_pages(
    spark: SparkSession, folder: Folder, output: Folder | None = None
) -> DataFrame:
    """Write the pages to archive packages, then read them back and summarize each page's record."""
    packages = write_packages(
        read_table(spark, folder, "pages"), output or new_scratch_path(spark)
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    records = materialize_and_cleanup(
        read_packages(packages).select(
            "record_id", "record_type", "original_id", "page_id", *payload_cols
        )
    )
    return resolve_revisits(records, payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Apply the quality rules to each document. ``base_failed`` flags those that are too short or repetitive."""
    base_rules = F.lit([quality.TOO_SHORT.name, quality.REPETITIVE.name])
    return quality.apply_quality_rules(_read_documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def secret_spans(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report the secrets in each document. The counts and digest cover only rule-based findings."""
    docs = _read_documents(spark, folder)
    annotated = secret_scan.find_secrets(
        docs, secret_scan.SecretModel.fit(secret_scan.generate_training_samples(docs))
    )
    rule_kinds = list(secret_scan.RULES)
    return _build_span_report(
        annotated,
        "secrets",
        rule_kinds,
        lambda span: [span["start"], _kind_position(span, secret_scan.KINDS)],
    )


def formatted_conversations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Format each conversation for training, including its loss mask spans."""
    return format_reply_trees(
        turns_to_messages(read_table(spark, folder, "conversations"))
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests of their turns and of the text in their loss spans."""
    parsed = conversations.select(
        "conv_id",
        parse_conversation(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        _count("turns").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def duplicate_classes(
    spark: SparkSession, folder: Folder, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, and flag one document per class to keep."""
    classes = assign_duplicate_classes(
        _read_documents(spark, folder), Likeness(threshold)
    )
    return classes.selectExpr(
        "doc_id", "class_id", "class_size", "doc_id <=> class_id AS kept"
    )


def language_model_scores(
    spark: SparkSession,
    folder: Folder,
    output: Folder | None = None,
    folds: int = 7,
    held_out_fold: int = 2,
) -> DataFrame:
    """Score every document with a trigram model trained on all but the held-out fold."""
    is_training = ~(F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(
        held_out_fold
    )
    model, scores = fit_and_score(_read_documents(spark, folder), is_training, output)
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        deduplicated_lines,
        duplicate_classes,
        benchmark_overlap,
        personal_data_spans,
        secret_spans,
        language_model_scores,
        packed_pieces,
        formatted_conversations,
        archived_pages,
    )
}


def _read_documents(spark: SparkSession, folder: Folder) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _count(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def _kind_position(span: Column, kinds: Sequence[str]) -> Column:
    return F.array_position(F.lit(list(kinds)), span["kind"])


def _build_span_report(
    df: DataFrame,
    column: str,
    rule_kinds: Sequence[str],
    sort_key: Callable[[Column], list],
) -> DataFrame:
    """Report per-kind counts and a digest of the rule-based spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        def build_entry(span: Column) -> Column:
            return F.struct(
                *sort_key(span),
                F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                    "label"
                ),
            )

        return F.array_join(F.sort_array(F.transform(spans, build_entry))["label"], ",")

    def count_kind(kind: str) -> Column:
        return _count(F.filter(rule_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    rule_spans = F.filter(column, lambda span: span["by_rule"])
    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return df.select(
        "doc_id",
        *map(count_kind, rule_kinds),
        digest,
        format_spans(F.col(column)).alias("spans"),
    )
