"""Tests for the compressed n-gram model against a dictionary-based reference with the same smoothing."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm.ngrams.blocks import pack_ngrams, unpack_ngrams
from rollbook.llm.ngrams.elias_fano import EliasFano
from rollbook.llm.ngrams.model import (
    TaskSizes,
    fit_and_score,
    fit_model,
    load_model,
    score_documents,
)
from rollbook.llm.ngrams.trie import PROBABILITIES, Trie, quantize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)


def tokens_of(text):
    return ["<start> ", *split_on_whitespace(ascii_lower(text)), "<end> "]


class ReferenceModel:
    """Interpolated absolute discounting, with ``round_fn`` applied to discounted probabilities and backoff weights."""

    def __init__(self, texts, order, round_fn=float):
        self.order, self.rounded = order, round_fn
        self.seen = Counter(
            tuple(tokens[start : start + length])
            for tokens in map(tokens_of, texts)
            for length in range(1, order + 1)
            for start in range(len(tokens) - length + 1)
        )
        self.words = Counter(token for text in texts for token in tokens_of(text)[1:])
        self.successors = Counter(ngram[:-1] for ngram in self.seen)
        self.rare = Counter((len(ngram), count) for ngram, count in self.seen.items())
        self.outcomes = self.words.total() + len(self.words) + 1

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.words[ngram[0]] + 1) / self.outcomes
        lower_order_prob = self.probability(ngram[1:])
        context_count = self.seen[ngram[:-1]]
        if not context_count:
            return lower_order_prob
        n1 = self.rare[len(ngram), 1]
        n2 = self.rare[len(ngram), 2]
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        discounted_prob = self.seen[ngram] and self.rounded(
            (self.seen[ngram] - discount) / context_count
        )
        return (
            discounted_prob
            + self.rounded(discount * self.successors[ngram[:-1]] / context_count)
            * lower_order_prob
        )

    def score(self, text, order):
        tokens = tokens_of(text)
        ngrams = Counter(
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        )
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in ngrams.items()
        )


def generate_sentence(rng):
    """Generate a synthetic sentence in which each word has only a few likely successors."""
    word_ids = [rng.randrange(60)]
    for _ in range(rng.randint(0, 25)):
        word_ids.append(
            (word_ids[-1] * 7 + rng.choice([1, 1, 1, 2, 3, rng.randrange(60)])) % 60
        )
    return " ".join(rng.choice("wW") + str(word_id) for word_id in word_ids)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 1, 2, 70, 2**20, 2**40]), min_size=1, max_size=400),
    st.integers(0, 1),
)
def test_elias_fano_decodes_and_finds_every_value(gaps, offset):
    values = np.cumsum(gaps) - offset
    encoded = EliasFano.of(values)
    queries = np.concatenate([values, values + 1, [0, 2**55]])
    index_by_value = {value: index for index, value in enumerate(values.tolist())}
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert encoded.find(queries).tolist() == [
        index_by_value.get(value, -1) for value in queries.tolist()
    ]
    assert (
        EliasFano.of(values // 100).at(np.arange(len(values))).tolist()
        == (values // 100).tolist()
    )


def test_elias_fano_bits_per_value_stay_near_log2_of_mean_gap():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2**11, 50_000))
    assert (
        8 * sum(array.nbytes for array in EliasFano.of(values)) / len(values) < 10 + 5.1
    )


@settings(deadline=None)
@given(st.sets(st.tuples(*[st.sampled_from([0, 1, 300, 2**32 - 1])] * 3), min_size=1))
def test_sorted_ngrams_round_trip_through_packing(rows):
    ngrams = np.array(sorted(rows), np.uint32).T
    assert (unpack_ngrams(pack_ngrams(ngrams), 3) == ngrams).all()


def test_smoothed_probabilities_sum_to_one_per_context():
    rng = random.Random(1)
    model = ReferenceModel([generate_sentence(rng) for _ in range(100)], order=3)
    for context in [("<start> ",), ("w1", "w8"), ("w1", "w1"), ("never", "seen")]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, sizes",
    [
        (3, TaskSizes()),
        (4, TaskSizes(block_bytes=9_000, shard_tokens=45, bucket_words=3)),
    ],
    ids=["whole", "cut"],
)
def test_scores_match_reference_model_regardless_of_sharding(spark, order, sizes):
    rng = random.Random(2)
    texts = [
        *(generate_sentence(rng) for _ in range(200)),
        *(f"of the w{i} of the" for i in range(90)),
        generate_text(300, seed=1),
    ]
    rows = [*enumerate(texts), (301, "w1 w8 " * 20_000), *EDGE_CASE_ROWS]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 5]
    model, scores_df = fit_and_score(
        make_documents_df(spark, rows),
        F.col("doc_id") % 5 != 0,
        order=order,
        sizes=sizes,
    )
    exact = ReferenceModel(train_texts, order)
    quantized = ReferenceModel(
        train_texts, order, lambda value: PROBABILITIES[quantize(value)]
    )
    assert (model.train_tokens, model.train_words) == (
        exact.words.total(),
        len(exact.words),
    )
    assert len(model.shards) == 1 if sizes == TaskSizes() else len(model.shards) > 30

    score_rows = sorted(
        scores_df.collect(),
        key=lambda row: (row.doc_id is None, row.doc_id, row.n_tokens),
    )
    input_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0], len(tokens_of(row[1])))
    )
    for row, (doc_id, text) in zip(score_rows, input_rows, strict=True):
        tokens = tokens_of(text)[1:]
        assert row[:4] == (
            doc_id,
            not (doc_id or 0) % 5,
            len(tokens),
            sum(token in exact.words for token in tokens),
        )
        assert row.base_score == pytest.approx(exact.score(text, 1))
        assert row.score == pytest.approx(quantized.score(text, order))
        assert row.score == pytest.approx(
            exact.score(text, order), abs=0.03 * len(tokens)
        )


def test_saved_model_is_memory_mapped_and_scores_ordered_text_above_shuffled(
    spark, output
):
    rng = random.Random(3)
    fit_model(
        make_documents_df(
            spark, [(doc_id, generate_sentence(rng)) for doc_id in range(400)]
        ),
        output,
        order=2,
    )
    model = load_model(spark, output)
    words = " ".join(generate_sentence(rng) for _ in range(20)).split()
    unseen_df = make_documents_df(
        spark, [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    )
    ordered, shuffled = sorted(score_documents(unseen_df, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < ordered.score / 0.7
    assert (
        not Trie.open(f"{model.folder}/tries/{model.shards[0]}")
        .levels[1]
        .words.low.flags.writeable
    )
    assert score_documents(make_documents_df(spark, []), model).collect() == []


def test_saved_multi_bucket_vocabulary_distinguishes_known_and_unknown_words(
    spark, output
):
    fit_model(
        make_documents_df(spark, [(1, "a b c d a")]),
        output,
        sizes=TaskSizes(bucket_words=1),
    )
    oov_text = " ".join(f"new{i}" for i in range(50))
    (row,) = score_documents(
        make_documents_df(spark, [(2, f"A d {oov_text}")]), load_model(spark, output)
    ).collect()
    assert (row.n_tokens, row.n_known) == (53, 3)
    assert row.base_score == pytest.approx(math.log10(3 * 2 * 2 / 12**53))


def test_empty_training_set_yields_zero_scores(spark):
    model, scores_df = fit_and_score(
        make_documents_df(spark, [(1, "two words")]), F.lit(False)
    )
    assert model.shards == [] and list(map(tuple, scores_df.collect())) == [
        (1, True, 3, 0, 0.0, 0.0)
    ]
