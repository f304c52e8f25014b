"""Detect passwords, keys and tokens in text using only built-in Spark functions.

Regex rules match secrets with a recognizable format. Every other long token is scored by two
character-level Markov models, one of random strings and one of ordinary identifiers, and is flagged
as a secret if it is much more likely under the first.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.errors import UsageError
from rollbook.llm.common.samples import seeded_randint, fill_placeholders, seeded_choice
from rollbook.llm.common.spans import (
    nested_literal,
    make_finding,
    let,
    matches,
    redact_spans,
    drop_covered_findings,
)
from rollbook.llm.common.tables import text_or_empty, with_struct_fields

_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""

# For each kind: the pattern to match (leftmost, non-overlapping) and a prefix pattern that validates each match.
RULES = {
    "assign": (f"{_ASSIGNMENT}{_VALUE_CHAR}++", f"{_ASSIGNMENT}{_VALUE_CHAR}{{12}}"),
    "access": ("AKIA[A-Z0-9]++", ".{18}"),
    "hex": ("[0-9a-f]{16,}+", ""),
}
KINDS = (*RULES, "random")

_TOKEN = "[A-Za-z0-9+/_-]{16,}+={0,2}"

# Markov states, numbered from 1. State 0 is the start of a string or any character outside the alphabet.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(_ALPHABET) + 1
_PSEUDOCOUNT = 0.5

# Common words in source code identifiers.
_CODE_WORDS = """
    abstract access account add address api application array async auth backup base batch block body buffer build
    byte cache callback change check child class client code column command config connection content context
    controller copy count create current data database date debug default delete description device directory
    document download element empty encoding engine error event exception execute factory field file filter find
    format function get global group handler hash header helper home http image implementation index info
    initialize input instance interface item java job json key label layout length library line link list load local
    lock log main manager map max message method model module name network new node null number object option output
    package page parse path pool port process project property provider proxy public python query queue read record
    remove request resource response result row schema search server service session set size source sql start state
    status storage stream string support sync system table task template test text thread time type update url user
    util value version view widget window with worker wrapper write xml zone
""".split()

# Templates for random strings. See PLACEHOLDERS for the symbols.
_RANDOM_FORMATS = (
    "*" * 32,
    "*" * 24,
    "~" * 40,
    "~" * 24,
    "&" * 32,
    "!" * 24,
    "%" * 24,
    "?" * 24,
)
_NUMBER_FORMATS = (
    "",
    "",
    "",
    "",
    "",
    "#",
    "##",
    "v#",
    "20##",
    "20##0#1#",
    "############",
)
_FILLERS = tuple(character * 20 for character in "-_xX0A/+")
_ROWS_PER_FILLER = 50
_WORDS_PER_NAME = 3
_NAMES_PER_DOCUMENT = 20


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (natural log) of character transitions in random versus ordinary strings.

    Attributes:
        log_ratios: One ratio per pair of states, in row-major order.
        min_evidence: The minimum total log ratio for a token to be flagged. It represents the prior odds against
            a token being a secret, so the default of 12 requires a likelihood ratio of about 160,000 to 1.
    """

    log_ratios: list[float]
    min_evidence: float = 12.0

    @classmethod
    def fit(cls, samples: DataFrame) -> SecretModel:
        """Fit the model to the transitions in ``value``, labeled by ``is_secret``. Rows with either null are ignored."""
        bigrams = samples.dropna(subset=["value", "is_secret"]).select(
            "is_secret", F.explode(_encode_bigrams(F.col("value")))
        )
        # Safe to collect: there are at most two counts per pair of states, regardless of the number of samples.
        counts = {
            (label, bigram): count
            for label, bigram, count in bigrams.groupBy(*bigrams.columns)
            .count()
            .collect()
        }
        if len({label for label, _ in counts}) < 2:
            raise UsageError("the samples must hold both secrets and ordinary strings")
        secret_log_probs, ordinary_log_probs = (
            _transition_log_probabilities(counts, label) for label in (True, False)
        )
        return cls(
            [
                round(secret - ordinary, 3)
                for secret, ordinary in zip(secret_log_probs, ordinary_log_probs)
            ]
        )

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a string, which is positive if it looks random."""
        ratios = nested_literal(self.log_ratios, "array<double>")
        return F.aggregate(
            _encode_bigrams(token), F.lit(0.0), lambda acc, bigram: acc + ratios[bigram]
        )

    def findings(self, text: Column) -> Column:
        """Return all rule matches, plus the random tokens not covered by another finding."""

        def apply_rule(kind: str) -> Column:
            pattern, prefix = RULES[kind]
            valid = F.filter(
                matches(text, pattern), lambda match: match["value"].rlike(f"^{prefix}")
            )
            return F.transform(valid, lambda match: make_finding(match, kind))

        scored = F.transform(
            matches(text, _TOKEN),
            lambda match: make_finding(match, "random", self.evidence(match["value"])),
        )
        flagged = F.filter(
            scored, lambda finding: finding["score"] >= self.min_evidence
        )
        return drop_covered_findings(F.concat(*map(apply_rule, RULES), flagged))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``secrets``: spans sorted by ``start``, with ``end``, ``kind``, ``by_rule`` and the model's ``score``.

    The kinds are ``assign``, a name such as ``password`` with a value of 12 or more characters;
    ``access``, a cloud access key; ``hex``, 16 or more hexadecimal digits; and ``random``, a token
    of 16 or more characters flagged by the model. Spans may overlap, and a null text has none. Runs
    as a single projection, with no shuffle.
    """
    return docs.withColumn("secrets", model.findings(text_or_empty()))


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Add ``secrets`` as in ``find_secrets`` and redact them from ``text``. Spans refer to the original text."""

    def redact(spans: Column) -> Column:
        return F.struct(
            redact_spans(F.col("text"), spans, placeholder).alias("text"),
            spans.alias("secrets"),
        )

    return with_struct_fields(docs, let(model.findings(text_or_empty()), redact))


def generate_training_samples(
    docs: DataFrame, num_rows: int = 20_000, max_documents: int = 2_000
) -> DataFrame:
    """Generate labeled samples for ``SecretModel.fit`` when no reviewed findings are available.

    The positives are ``num_rows`` random strings. The negatives are as many synthetic identifiers, some
    fillers such as ``xxxx``, and identifiers built from the plain words of at most ``max_documents``
    documents, sampled by hash, to avoid false positives on long words in the corpus's own languages.
    """
    ids = docs.sparkSession.range(num_rows)
    row_id = F.col("id")
    secrets = ids.select(
        fill_placeholders(seeded_choice(_RANDOM_FORMATS, row_id), row_id).alias(
            "value"
        ),
        F.lit(True).alias("is_secret"),
    )
    code_phrases = ids.select(
        "id",
        F.array(
            *(
                seeded_choice(_CODE_WORDS, row_id, index)
                for index in range(_WORDS_PER_NAME)
            )
        ),
    )
    phrases = code_phrases.toDF("id", "words").union(
        _sample_corpus_phrases(docs, max_documents)
    )
    fillers = ids.filter(row_id % _ROWS_PER_FILLER == 0).select(
        seeded_choice(_FILLERS, row_id)
    )
    non_secrets = phrases.select(_build_identifier(F.col("words"), row_id)).union(
        fillers
    )
    return secrets.union(non_secrets.select("*", F.lit(False)))


def _sample_corpus_phrases(docs: DataFrame, max_documents: int) -> DataFrame:
    """Return short phrases of plain words, each with a seed, from several positions in each sampled document."""
    texts = docs.select("text", F.xxhash64("text").alias("hash"))
    sampled_hashes = (
        texts.select("hash").distinct().orderBy("hash").limit(max_documents)
    )
    sampled_docs = texts.join(F.broadcast(sampled_hashes), "hash").dropDuplicates(
        ["hash"]
    )

    def sample_phrases(words: Column) -> Column:
        def sample_phrase(index: Column) -> Column:
            return F.slice(
                words,
                seeded_randint(F.size(words), F.col("hash"), index) + 1,
                _WORDS_PER_NAME,
            )

        return F.when(
            F.size(words) > 0,
            F.transform(
                F.sequence(F.lit(1), F.lit(_NAMES_PER_DOCUMENT)), sample_phrase
            ),
        )

    plain_words = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z][a-z]{1,19}+(?=[\s,.]|\z)"), 0
    )
    exploded = sampled_docs.select(
        "hash", F.posexplode(let(plain_words, sample_phrases)).alias("place", "words")
    )
    return exploded.select(F.xxhash64("hash", "place"), "words")


def _build_identifier(words: Column, seed: Column) -> Column:
    """Join the words and an optional numeric suffix using a naming convention chosen by the seed."""
    parts = F.array_remove(
        F.array_append(
            words,
            fill_placeholders(seeded_choice(_NUMBER_FORMATS, seed, "number"), seed),
        ),
        "",
    )
    phrase = F.lower(F.array_join(parts, " "))
    styles = [
        (F.initcap, ""),
        (F.initcap, ""),
        (F.initcap, "-"),
        (F.upper, "_"),
        (F.upper, ""),
    ]
    styles += [(F.lower, separator) for separator in ("", "_", "-", "/")]
    variants = F.array(
        *(
            F.replace(case_fn(phrase), F.lit(" "), F.lit(separator))
            for case_fn, separator in styles
        )
    )
    return variants[seeded_randint(len(styles), seed, "style")]


def _encode_bigrams(value: Column) -> Column:
    """Encode each character and its predecessor as an index into the flattened transition matrix."""

    def encode_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, index: F.coalesce(F.get(states, index - 1), F.lit(0))
            * _NUM_STATES
            + state,
        )

    characters = F.array_remove(F.split(F.rtrim(value, F.lit("=")), ""), "")
    return let(
        F.transform(characters, lambda character: F.instr(F.lit(_ALPHABET), character)),
        encode_transitions,
    )


def _transition_log_probabilities(
    counts: dict[tuple[bool, int], int], label: bool
) -> list[float]:
    smoothed = [
        counts.get((label, bigram), 0) + _PSEUDOCOUNT
        for bigram in range(_NUM_STATES**2)
    ]
    totals = [
        sum(smoothed[state * _NUM_STATES : (state + 1) * _NUM_STATES])
        for state in range(_NUM_STATES)
    ]
    return [
        math.log(smoothed[src * _NUM_STATES + dst] / totals[src])
        for src, dst in product(range(_NUM_STATES), repeat=2)
    ]
