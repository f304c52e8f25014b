"""Tests for recurring line removal, using handcrafted cases and a pure-Python reference template tree."""

import math
import random
import re
from collections import Counter, defaultdict

from rollbook.llm.line_templates import drop_recurring_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_extra_columns,
    generate_text,
    split_on_whitespace,
)


def masked(line):
    tokens = split_on_whitespace(line)
    words = [
        token
        for token in tokens
        if re.fullmatch(r"[A-Za-z\x80-\U0010ffff][^0-9]*", token)
    ]
    return tuple(
        None if re.search("[0-9]", token) and 3 * len(words) >= len(tokens) else token
        for token in tokens
    )


def expected_drops(rows, min_documents):
    lines_by_doc = {
        row: dict(enumerate(map(masked, (row[1] or "").split("\n")))) for row in rows
    }
    leaves = defaultdict(set)
    for tokens in filter(
        None, (tokens for lines in lines_by_doc.values() for tokens in lines.values())
    ):
        leaves[len(tokens), tokens[:2]].add(tokens)

    templates = {}
    for leaf, members in leaves.items():
        support = Counter(field for tokens in members for field in enumerate(tokens))
        for tokens in members:
            cutoff = sorted(support[field] for field in enumerate(tokens))[
                -math.ceil(len(tokens) * 3 / 5)
            ]
            templates[tokens] = leaf, *(
                field
                for field in enumerate(tokens)
                if cutoff < 3 or support[field] >= cutoff
            )

    docs_by_template = defaultdict(dict)
    for row in sorted(lines_by_doc, key=lambda row: -1 if row[0] is None else row[0]):
        for tokens in filter(None, lines_by_doc[row].values()):
            docs_by_template[templates[tokens]][row] = True

    def should_drop(row, tokens):
        return (
            len(docs := list(docs_by_template[templates[tokens]])) >= min_documents
            and row != docs[0]
        )

    return {
        row: [i for i, tokens in lines.items() if tokens and should_drop(row, tokens)]
        for row, lines in lines_by_doc.items()
    }


def test_drops_templated_lines_and_preserves_prose(spark):
    bylines = [
        "Posted by ann in news with tag red",
        "Posted by bo in sport with tag blue",
        "Posted by cy in art with tag tan",
    ]
    bodies = [f"{generate_text(30, seed)}\n\n{seed} 17 4.5" for seed in range(3)]
    rows = [
        (doc_id, f"{bylines[doc_id]}\n{bodies[doc_id]}\nPage {doc_id} of 3")
        for doc_id in range(3)
    ]
    rows.append((3, "Posted by mistake, this letter reached nobody else"))
    cleaned = (
        drop_recurring_lines(make_documents_df(spark, rows), keep_first=False)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned] == [*bodies, rows[3][1]]
    assert [row.dropped_lines for row in cleaned] == [[0, 4], [0, 4], [0, 4], []]


def test_dropped_lines_match_reference_implementation(spark, any_group_size):
    rng = random.Random(1)
    passage = generate_text(60, seed=2)

    def generate_line():
        noise = " ".join(
            rng.choices(
                ["a", "b", "É", "7", "x9", "-"], [8, 3, 1, 1, 1, 1], k=rng.randint(0, 7)
            )
        )
        templated_line = (
            f"Last visit by {generate_text(1, rng.randrange(10**6))} from here"
        )
        return rng.choice(
            [
                noise,
                noise,
                templated_line,
                passage,
                generate_text(12, rng.randrange(10**6)),
            ]
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 6))))
        for doc_id in range(250)
    ]
    rows += [
        (250, "\n".join([generate_text(20_000, seed=3), *[passage] * 2_000])),
        (None, passage),
        *EDGE_CASE_ROWS,
    ]
    cleaned = drop_recurring_lines(
        make_documents_df(spark, rows).selectExpr("*", "text AS original"),
        min_documents=3,
    ).collect()
    expected = expected_drops(rows, min_documents=3)
    assert len(cleaned) == len(rows) and preserves_extra_columns(cleaned)
    assert {
        (row.doc_id, row.original): row.dropped_lines for row in cleaned
    } == expected
    assert expected[None, passage] == [] and len(expected[rows[250]]) == 2_000
    for row in cleaned:
        retained_lines = [
            line
            for i, line in enumerate((row.original or "").split("\n"))
            if i not in row.dropped_lines
        ]
        assert row.text == (row.original and "\n".join(retained_lines))


def test_handles_empty_input(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []
