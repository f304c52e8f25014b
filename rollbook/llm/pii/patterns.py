"""Strict rules, high-recall candidate patterns and feature extraction for PII detection.

The patterns use possessive quantifiers and only start matching at the beginning of a character run.
They match the same text as their plain equivalents, but in linear time and without recursion,
regardless of run length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.common.spans import make_finding, let, matches

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birthdate")


class PiiPattern(NamedTuple):
    """A regex for one PII kind. ``hint`` is a cheaper prefilter: text that does not match it is skipped."""

    kind: str
    expression: str
    hint: str = "[0-9]"

    def matches(self, text: Column) -> Column:
        """Return the leftmost non-overlapping matches, with their surrounding context."""
        return matches(
            F.when(text.rlike(self.hint), text).otherwise(""), self.expression
        )


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits from a string."""
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_valid_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(13, 19) & F.call_function(
        "luhn_check", extract_digits(value)
    )


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"

# Maps each pattern to its validator. Valid matches are PII regardless of context.
RULES: dict[PiiPattern, Callable[[Column], Column]] = {
    PiiPattern(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "@",
    ): F.isnotnull,
    PiiPattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"): _is_valid_ipv4,
    PiiPattern("card", r"[0-9](?:[ -]?[0-9])++"): _is_valid_card_number,
    PiiPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+"): lambda value: F.length(
        extract_digits(value)
    ).between(9, 15),
}

_OBFUSCATED_AT = r"(?: ?[(\[{] ?(?:at|AT) ?[)\]}] ?| @ )"
_OBFUSCATED_DOT = r"(?: ?[(\[{] ?(?:dot|DOT) ?[)\]}] ?| (?:dot|DOT) )"
_OBFUSCATED_HOST = rf"{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:(?:{_OBFUSCATED_DOT}|\.){_DOMAIN_LABEL})++|(?: at | AT |@){_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++"

# These patterns produce many false positives and may overlap. The classifier filters their matches.
CANDIDATE_PATTERNS = (
    PiiPattern(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++(?:{_OBFUSCATED_HOST})",
        r"[(\[{@]| (?:dot|DOT) ",
    ),
    PiiPattern(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?<!:)(?![\w:])",
        ":",
    ),
    PiiPattern("card", r"\d(?<!\d\d)(?:[ ./-]?\d){12,18}(?!\d)"),
    PiiPattern("phone", r"[(\d](?<![\w+].)(?:(?:\)[ -]?| \(|[ ./-])?\d){6,14}(?!\w)"),
    PiiPattern("ssn", r"\d(?<!\w\d)\d\d[ -]?\d\d[ -]?\d{4}(?!\w)"),
    PiiPattern(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    PiiPattern(
        "birthdate",
        r"\d(?<!\w\d)(?:\d?[./-]\d\d?[./-](?:19|20)\d\d|\d{3}-\d\d-\d\d)(?!\w)",
    ),
)

# Context keywords for each PII kind, in English, French, German and Spanish, followed by those for non-PII numbers.
CONTEXT_CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "client", "login"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "carte",
        "kreditkarte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "telephone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer", "national id"),
    "iban": ("iban", "account", "bank", "transfer", "compte", "konto", "cuenta"),
    "birthdate": ("born", "birth", "birthday", "dob", "née", "geboren", "nacimiento"),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "ticket",
        "tracking",
        "serial",
        "isbn",
        "sku",
        "part",
        "model",
        "version",
        "build",
    ),
    *(
        "error",
        "total",
        "price",
        "population",
        "published",
        "updated",
        "commande",
        "rechnung",
        "pedido",
    ),
)

# Regexes for the typical format of each PII kind.
_TYPICAL_FORMAT_PATTERNS = {
    "email": r"(?i)[(\[{@]|\b(?:com|org|net|edu|gov|de|fr|es|uk|io)$",
    "ip": r"\w{4}:.*:.*\d|\d.*\w{4}:.*:",
    "card": r"^[3-6]\d{3}([ ./-]?)\d{4}\1\d{4}\1\d{4}$",
    "phone": r"^(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$|^0\d(?:[ .]\d\d){4}$",
    "ssn": r"^\d{3}-\d\d-\d{4}$",
    "iban": r"^(?:DE|FR|ES|GB|IT|NL|BE|CH|AT)\d\d.{12}",
    "birthdate": r"19\d\d",
}


def find_rule_matches(text: Column) -> Column:
    """Return the strict rule matches that pass validation."""

    def find_valid_matches(pattern: PiiPattern) -> Column:
        valid_matches = F.filter(
            pattern.matches(text), lambda match: RULES[pattern](match["value"])
        )
        return F.transform(
            valid_matches, lambda match: make_finding(match, pattern.kind)
        )

    return F.concat(*map(find_valid_matches, RULES))


def generate_candidates(text: Column) -> Column:
    """Return the spans matched by the candidate patterns, each with a ``kind`` and a ``features`` array."""

    def find_candidates(pattern: PiiPattern) -> Column:
        return F.transform(
            pattern.matches(text),
            lambda match: match.withField("kind", F.lit(pattern.kind)),
        )

    def featurize(match: Column) -> Column:
        features = F.array(
            *(
                feature.cast("double")
                for feature in (*_format_features(match), *_context_features(match))
            )
        )
        return F.struct(
            *(match[name].alias(name) for name in ("start", "end", "kind")),
            features.alias("features"),
        )

    return F.transform(F.concat(*map(find_candidates, CANDIDATE_PATTERNS)), featurize)


def _format_features(match: Column) -> list[Column]:
    value = match["value"]
    return [
        *(match["kind"] == kind for kind in KINDS),
        _feature_for_kind(
            match, lambda kind: value.rlike(_TYPICAL_FORMAT_PATTERNS[kind])
        ),
        _is_valid_card_number(value),
        F.length(value),
        F.length(extract_digits(value)),
        *(
            F.regexp_count(value, F.lit(delimiter))
            for delimiter in (" ", "-", r"\.", "[/:]", r"[(\[{]")
        ),
    ]


def _context_features(match: Column) -> list[Column]:
    def contains_cue(side: str, cues: tuple[str, ...]) -> Column:
        return match[side].rlike(rf"(?iU)\b(?:{'|'.join(cues)})\b")

    return [
        _feature_for_kind(
            match, lambda kind: contains_cue("before", CONTEXT_CUES[kind])
        ),
        _feature_for_kind(
            match, lambda kind: contains_cue("after", CONTEXT_CUES[kind])
        ),
        contains_cue("before", NON_PII_CUES),
        match["before"].rlike(r"\d[ ./-]?\z") | match["after"].rlike(r"\A[ ./-]?\d"),
    ]


def _feature_for_kind(match: Column, feature_fn: Callable[[str], Column]) -> Column:
    return let(
        match["kind"],
        lambda match_kind: F.coalesce(
            *(F.when(match_kind == kind, feature_fn(kind)) for kind in KINDS)
        ),
    )
