"""Remove boilerplate lines, including variants that differ in a name, date or number.

Lines are parsed with a log template mining approach (He et al., "Drain: an online log parsing approach
with fixed depth tree", 2017). The parse tree routes each line to a leaf by token count and then by
leading tokens. Variable fields are inferred from the lines in each leaf:

- Tokens containing a digit are masked up front, unless the line has very few words, such as a numeric table row.
- A token's support is the number of distinct lines in the leaf with that token at the same position.
- A line's highest-support tokens (enough to meet the similarity threshold, plus ties) are constant,
  and the rest are variable. If the cutoff support is below three, all tokens are constant.

A template is a leaf plus its constant tokens. Since templates are derived from counts, they are
independent of line order, need no pairwise comparisons, and a leaf of any size can be split across tasks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.errors import UsageError
from rollbook.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix64,
    factorize,
    lengths_to_segment_ids,
    concat_ranges,
    salt_hashes,
    segment_sums,
)
from rollbook.llm.common.batches import (
    Batches,
    iter_text_chunks,
    align_batches_to_groups,
)
from rollbook.llm.common.spans import let
from rollbook.llm.common.tables import materialize_and_cleanup, unique_column_name
from rollbook.llm.common.words import NOT_WHITESPACE, TokenizedTexts
from rollbook.plans.joins import skew_join, union_all
from rollbook.plans.lineage import release
from rollbook.plans.sizing import group_rows

# Two similar lines are not enough to infer a template.
_MIN_SUPPORT = 3

# Numbers are treated as variables only in lines with at least one word per this many tokens.
_TOKENS_PER_WORD = 3

# Leaf sizes are estimated from a sample of documents, counting this many tokens as one row.
_TOKENS_PER_ROW = 10
_SAMPLED_ROWS_PER_GROUP = 1_000

_PARSED_LINE_SCHEMA = "line int, leaf bigint, shape bigint, tokens array<int>"


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    leading_tokens: int = 2,
    similarity: float = 0.6,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` documents.

    With ``keep_first``, the document with the lowest ``doc_id`` (nulls first) keeps its lines, so
    heavily duplicated text is not lost entirely. Lines with the same template match on their
    ``leading_tokens`` and on at least a ``similarity`` fraction of all tokens, ignoring numbers.

    Adds ``dropped_lines``, the zero-based indices of removed lines. Lines are split on ``\\n`` and tokens on ASCII
    whitespace. Blank lines and null texts are preserved. Rows with the same ID and text count as one document.
    """
    if min_documents < 2 or leading_tokens < 0 or not 0 < similarity <= 1:
        raise UsageError(
            "need min_documents >= 2, leading_tokens >= 0 and 0 < similarity <= 1"
        )
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    template_dfs = _assign_line_templates(
        docs.select(doc_key.alias("document"), "text"), leading_tokens, similarity
    )
    occurrences = (
        union_all(template_dfs)
        .groupBy("template", "document")
        .agg(F.collect_set("line").alias("lines"))
    )
    template_stats = occurrences.groupBy("template").agg(
        F.count("*").alias("documents"), F.min("document").alias("first")
    )
    duplicates = skew_join(
        occurrences,
        template_stats.filter(F.col("documents") >= min_documents),
        "template",
    )
    if keep_first:
        duplicates = duplicates.filter("document != first")
    lines_to_drop = materialize_and_cleanup(
        duplicates.groupBy("document").agg(
            F.sort_array(F.flatten(F.collect_list("lines"))).alias("lines")
        )
    )
    release(*template_dfs)

    key_col = unique_column_name(docs, "document")
    lines_col = unique_column_name(docs, "lines")
    joined = skew_join(
        docs.withColumn(key_col, doc_key),
        lines_to_drop.toDF(key_col, lines_col),
        key_col,
        "left",
    )
    output_cols = {
        "text": F.when(F.isnull(lines_col), F.col("text")).otherwise(
            _remove_lines(F.col("text"), F.col(lines_col))
        ),
        "dropped_lines": F.coalesce(lines_col, F.array()),
    }
    return joined.withColumns(output_cols).drop(key_col, lines_col)


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")

    return let(F.split(text, "\n"), join_remaining)


def _assign_line_templates(
    docs: DataFrame, leading_tokens: int, similarity: float
) -> list[DataFrame]:
    """Return materialized DataFrames whose union maps each (``document``, ``line``) to its ``template``."""
    document_ddl = f"document {dict(docs.dtypes)['document']}"

    def parse(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_parse_lines, leading_tokens=leading_tokens),
            f"{document_ddl}, {_PARSED_LINE_SCHEMA}",
        )

    def mine_by_leaf(lines: DataFrame) -> DataFrame:
        partitioned = lines.repartition("leaf").sortWithinPartitions("leaf")
        return partitioned.mapInArrow(
            partial(_mine_templates, similarity=similarity),
            f"{document_ddl}, line int, template bigint",
        )

    max_rows = group_rows(docs.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_GROUP / max_rows)
    leaf_sizes = (
        parse(docs.sample(fraction, seed=0))
        .groupBy("leaf")
        .agg(F.sum(F.size("tokens")).alias("size"))
    )
    skewed_leaves = materialize_and_cleanup(
        leaf_sizes.filter(F.col("size") > max_rows * _TOKENS_PER_ROW * fraction).select(
            "leaf"
        )
    )
    if skewed_leaves.isEmpty():
        return [materialize_and_cleanup(mine_by_leaf(parse(docs)))]

    regular_templates = materialize_and_cleanup(
        mine_by_leaf(skew_join(parse(docs), skewed_leaves, "leaf", "left_anti"))
    )
    skewed_lines = materialize_and_cleanup(
        skew_join(parse(docs), skewed_leaves, "leaf", "left_semi")
    )
    skewed_templates = materialize_and_cleanup(
        _mine_templates_distributed(skewed_lines, similarity)
    )
    release(skewed_lines)
    return [regular_templates, skewed_templates]


def _mine_templates_distributed(lines: DataFrame, similarity: float) -> DataFrame:
    """Mine the same templates as ``_mine_templates``, aggregating support in Spark for leaves too large for a task."""
    shapes = lines.select("leaf", "shape", "tokens").distinct()
    fields = shapes.select(
        "leaf", "shape", F.posexplode("tokens").alias("place", "token")
    )
    field_keys = ["leaf", "place", "token"]
    frequent_fields = (
        fields.groupBy(field_keys)
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= _MIN_SUPPORT)
    )
    shapes_with_support = (
        skew_join(fields, frequent_fields, field_keys, "left")
        .fillna(1, ["support"])
        .groupBy("leaf", "shape")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token", "support"))).alias(
                "fields"
            )
        )
        .selectExpr(
            "leaf", "shape", "fields.token AS tokens", "fields.support AS support"
        )
    )

    def assign_templates(batches: Batches) -> Batches:
        for batch in batches:
            templates = _hash_templates(
                *_fields(batch), batch["support"].flatten().to_numpy(), similarity
            )
            yield batch.select(["shape"]).append_column("template", pa.array(templates))

    templates = shapes_with_support.mapInArrow(
        assign_templates, "shape bigint, template bigint"
    )
    return skew_join(
        lines.select("document", "line", "shape"), templates, "shape"
    ).drop("shape")


def _parse_lines(batches: Batches, leading_tokens: int) -> Batches:
    """Emit one row per non-blank line, with hashes of its ``leaf``, its ``tokens`` and the full line (``shape``)."""
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts.of(chunk["text"], NOT_WHITESPACE, lower_case=False)
        newlines = np.flatnonzero(words.data == ord("\n"))
        lengths = np.diff(np.searchsorted(words.starts, newlines), prepend=0)
        line_ids = np.flatnonzero(lengths)
        lengths = lengths[line_ids]
        first_lines = np.searchsorted(newlines, words.text_bounds)
        bounds = lengths_to_offsets(lengths)
        text_ids = np.searchsorted(first_lines, line_ids, "right") - 1

        tokens = words.hashes()
        positions = concat_ranges(0, lengths)
        tokens[_is_numeric_variable(words, bounds)] = 0
        salted = salt_hashes(tokens, positions + 1)
        columns = {
            "document": chunk["document"].take(text_ids),
            "line": (line_ids - first_lines[text_ids]).astype(np.int32),
            "leaf": salt_hashes(
                segment_sums(salted * (positions < leading_tokens), bounds), lengths
            ).view(np.int64),
            "shape": segment_sums(salted, bounds).view(np.int64),
            "tokens": to_list_array(bounds, tokens.astype(np.int32)),
        }
        yield pa.record_batch(columns)


def _is_numeric_variable(words: TokenizedTexts, bounds: np.ndarray) -> np.ndarray:
    """Flag tokens that contain a digit, in lines with enough words (digit-free tokens that start with a letter)."""
    digit_offsets = np.flatnonzero((words.data >= ord("0")) & (words.data <= ord("9")))
    has_digit = np.zeros(len(words.starts), bool)
    has_digit[np.searchsorted(words.starts, digit_offsets, "right") - 1] = True
    first_bytes = words.data[words.starts] | 0x20
    is_word = ~has_digit & (
        (first_bytes > 127) | (first_bytes >= ord("a")) & (first_bytes <= ord("z"))
    )
    lengths = np.diff(bounds)
    return has_digit & np.repeat(
        segment_sums(is_word, bounds) * _TOKENS_PER_WORD >= lengths, lengths
    )


def _mine_templates(batches: Batches, similarity: float) -> Batches:
    for batch in align_batches_to_groups(batches, "leaf"):
        shape_ids, unique_indices = factorize(batch["shape"].to_numpy())
        fields, bounds = _fields(batch.select(["leaf", "tokens"]).take(unique_indices))
        field_ids, _ = factorize(fields)
        templates = _hash_templates(
            fields, bounds, np.bincount(field_ids)[field_ids], similarity
        )
        yield batch.select(["document", "line"]).append_column(
            "template", pa.array(templates[shape_ids])
        )


def _fields(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each (leaf, position, token) tuple, and the line offsets into those hashes."""
    lengths = lines["tokens"].value_lengths().to_numpy()
    packed = concat_ranges(0, lengths).view(np.uint64) << 32 | lines[
        "tokens"
    ].flatten().to_numpy().view(np.uint32)
    return mix64(
        mix64(packed) + np.repeat(lines["leaf"].to_numpy().view(np.uint64), lengths)
    ), lengths_to_offsets(lengths)


def _hash_templates(
    fields: np.ndarray, bounds: np.ndarray, support: np.ndarray, similarity: float
) -> np.ndarray:
    """Compute each line's template hash from its constant fields."""
    lengths = np.diff(bounds)
    line_ids = lengths_to_segment_ids(lengths)
    scale = support.max() + 1
    sorted_keys = np.sort(line_ids * scale + support)
    min_constants = np.ceil(np.round(similarity * lengths, 6)).astype(np.int64).clip(1)
    support_cutoffs = sorted_keys[bounds[1:] - min_constants] % scale
    support_cutoffs[support_cutoffs < _MIN_SUPPORT] = 0
    return segment_sums(fields * (support >= support_cutoffs[line_ids]), bounds).view(
        np.int64
    )
