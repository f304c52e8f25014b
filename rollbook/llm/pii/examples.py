"""Generate synthetic labeled sentences for training a detector when no annotated text is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common.samples import seeded_randint, fill_placeholders, seeded_choice
from rollbook.llm.common.spans import nested_literal
from rollbook.llm.pii.patterns import CONTEXT_CUES, NON_PII_CUES

# Formats that are PII unless the preceding context indicates otherwise. See PLACEHOLDERS for the symbols.
_DISTINCTIVE_FORMATS = {
    "email": (
        "????? (at) ?????? (dot) com",
        "???.???? [at] ?????.org",
        "?????? at ????? dot net",
        "????## @ ????.de",
    ),
    "ip": (
        "2001:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%#",
        "2a0%:%%%:%%%%::%#",
        "fe80::%%%%:%%%:%%%#",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "FR#########################",
    ),
}

# Formats that are PII only when next to a matching context cue.
_AMBIGUOUS_FORMATS = {
    "card": (
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "4###############",
        "37## ###### #####",
    ),
    "phone": (
        "##########",
        "###-####",
        "### ### ####",
        "0### #######",
        "0##/#######",
        "### ## ## ##",
    ),
    "ssn": ("#########", "### ## ####"),
    "birthdate": ("1#/0#/19##", "2#.0#.19##", "19##-0#-1#", "#/#/200#", "200#-0#-2#"),
}

# Formats of non-PII values such as times, amounts and product codes.
_NON_PII_FORMATS = (
    *(
        "1#:##:##",
        "#:##:##",
        "978-#-###-#####-#",
        "## ### ###",
        "#.###.###",
        "#.########",
        "19##-20##",
        "##.#.#####",
    ),
    *(
        "20##-0#-1# ##",
        "# ## ### ## # ###",
        "^^##^^##########",
        "std::add",
        "???? at ??? dot ??????",
    ),
)

_SENTENCE_PREFIXES = (
    "",
    "",
    "see ",
    "my ",
    "Please note the ",
    "as agreed, ",
    "und die ",
    "voici le ",
    "and then\n",
)
_CUE_CONNECTORS = (" ", ": ", " is ", " number ", " no. ", " me at ", " on ", "=")
_SENTENCE_SUFFIXES = (
    "",
    ".",
    ", thanks",
    " for details.",
    "\nThe next day",
    " et la suite",
    ") and so on",
)


def generate_training_examples(spark: SparkSession, rows: int = 6_000) -> DataFrame:
    """Generate sentences with one value each, as ``text`` and ground-truth ``spans`` (empty for non-PII values)."""
    cases = nested_literal(
        _build_example_cases(),
        "array<struct<layout: string, cues: array<string>, kind: string>>",
    )
    row_id = F.col("id")
    case = cases[seeded_randint(F.size(cases), row_id, "case")]
    parts_df = spark.range(rows).select(
        "id",
        case["kind"].alias("kind"),
        fill_placeholders(case["layout"], row_id).alias("value"),
        case["cues"][seeded_randint(F.size(case["cues"]), row_id, "cue")].alias("cue"),
    )
    cue_phrase = F.when(
        F.col("cue") != "",
        F.concat("cue", seeded_choice(_CUE_CONNECTORS, row_id, "link")),
    ).otherwise("")
    prefix = F.concat(seeded_choice(_SENTENCE_PREFIXES, row_id, "opening"), cue_phrase)
    span = F.struct(
        F.length(prefix).alias("start"),
        (F.length(prefix) + F.length("value")).alias("end"),
        "kind",
    )
    return parts_df.select(
        F.concat(
            prefix, "value", seeded_choice(_SENTENCE_SUFFIXES, row_id, "ending")
        ).alias("text"),
        F.filter(F.array(span), lambda candidate: F.isnotnull(candidate["kind"])).alias(
            "spans"
        ),
    )


def _build_example_cases() -> list[dict]:
    """Pair formats with matching cues, no cue and non-PII cues, labeling each case with its PII kind or None."""
    cases = [
        (template, cues, None)
        for template in _NON_PII_FORMATS
        for cues in ([""], NON_PII_CUES)
    ]
    for templates_by_kind in (_DISTINCTIVE_FORMATS, _AMBIGUOUS_FORMATS):
        for kind, templates in templates_by_kind.items():
            no_cue_label = kind if templates_by_kind is _DISTINCTIVE_FORMATS else None
            non_pii_cue_label = kind if kind in ("email", "ip", "iban") else None
            for template in templates:
                cases += [
                    (template, CONTEXT_CUES[kind], kind),
                    (template, [""], no_cue_label),
                    (template, NON_PII_CUES, non_pii_cue_label),
                ]
    return [
        {"layout": template, "cues": cues, "kind": kind}
        for template, cues, kind in cases
    ]
