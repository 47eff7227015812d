from __future__ import annotations

import itertools
import random
import textwrap

import pytest

from layover.llm import queries
from layover.llm.license_templates import (
    BSD_TEXT,
    BSD_THIRD_CLAUSE,
    GPL_HEADER,
    MIT_TEXT,
    TEMPLATES,
)
from layover.llm.licenses import scan_licenses
from layover.llm.tables import read_table
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    prose,
    uses_python_workers,
    texts,
    collect_sorted,
    with_conflicting_columns,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_every_template_matches_itself(spark):
    matches = scan_licenses(
        texts(spark, enumerate(template for _, template in TEMPLATES))
    )
    expected = [(doc_id, name, 1.0) for doc_id, (name, _) in enumerate(TEMPLATES)]
    assert collect_sorted(matches.drop("licenses")) == collect_sorted(expected)


def test_detects_licenses_at_any_position(spark):
    # The copyright holder and the program are fictional.
    header = textwrap.indent(
        f"Copyright 2020 Ada Example\n\n{MIT_TEXT}", "# ", lambda _: True
    )
    modified_bsd = BSD_TEXT.format(BSD_THIRD_CLAUSE).replace(
        "the copyright holder", "Example Works Ltd"
    )
    rows = [
        (1, f"{header}\n\n{prose(1, 900)}", ["MIT"]),
        (2, " ".join(modified_bsd.split()), ["BSD-3-Clause"]),
        (
            3,
            f"{prose(3, 50_000)}. RELEASED under the *MIT* Licence! {prose(4, 50)}",
            ["MIT"],
        ),
        (
            4,
            "Licensed under CC BY-NC 4.0.\r\nAll rights reserved",
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        ),
        (5, "My driving license was released under the table.", []),
        (6, None, []),
        (7, "", []),
        (8, "License", []),
        (9, "All rights reserved.", [ALL_RIGHTS_RESERVED]),
        (9, "All rights reserved.", [ALL_RIGHTS_RESERVED]),
        (None, "// SPDX-License-Identifier: GPL-2.0", ["GPL-2.0"]),
    ]
    matches = scan_licenses(
        with_conflicting_columns(texts(spark, [row[:2] for row in rows]))
    ).collect()
    assert collect_sorted(
        (row.doc_id, row.licenses) for row in matches
    ) == collect_sorted(row[::2] for row in rows)
    assert all(row.license == next(iter(row.licenses), None) for row in matches)


@pytest.mark.parametrize("gap", ["\n", " "])
def test_detects_wrapped_license_in_text_without_blank_lines(spark, gap):
    rows = [
        (
            doc_id,
            gap.join(
                [
                    prose(doc_id, 400),
                    textwrap.fill(" ".join(template.split()), 30),
                    prose(-1, 400),
                ]
            ),
        )
        for doc_id, (_, template) in enumerate(TEMPLATES)
    ]
    expected = [
        (doc_id, name, 1.0, [name]) for doc_id, (name, _) in enumerate(TEMPLATES)
    ]
    assert collect_sorted(scan_licenses(texts(spark, rows))) == collect_sorted(expected)


def test_detects_modified_and_adjacent_licenses(spark):
    # The modifications to the license texts are synthetic.
    rows = [
        (1, "\n\n".join(textwrap.wrap(MIT_TEXT, 40)), ["MIT"]),
        (2, MIT_TEXT.replace("\n\n", f"\n{prose(2, 30)}\n"), ["MIT"]),
        (3, f"{GPL_HEADER.format(2)}\n{GPL_HEADER.format(3)}", ["GPL-2.0", "GPL-3.0"]),
        (
            4,
            MIT_TEXT.replace("\n\n", "\nAll rights reserved.\n"),
            [ALL_RIGHTS_RESERVED, "MIT"],
        ),
        (5, f"{MIT_TEXT}\nPictures under CC BY-NC 4.0.", ["CC-BY-NC-4.0", "MIT"]),
    ]
    docs = texts(
        spark,
        [
            (doc_id, f"{prose(0, 400)}\n{text}\n{prose(1, 400)}")
            for doc_id, text, _ in rows
        ],
    )
    assert collect_sorted(
        scan_licenses(docs).select("doc_id", "licenses")
    ) == collect_sorted(row[::2] for row in rows)


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_candidate_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(3)
    words = "a bb ccc dddd eeeee f gg hhh".split()
    templates = [
        (f"T{n:02}", " ".join(rng.choices(words, k=rng.randint(2, 25))))
        for n in range(20)
    ]

    def perturb(template: str) -> str:
        sampled_words = [word for word in template.split() if rng.random() < 0.9]
        return " ".join(sampled_words + rng.choices(words, k=rng.randint(0, 5)))

    def find_best_match(text: str) -> tuple:
        bigrams = list(itertools.pairwise(text.split()))
        candidates = []
        for name, template in templates:
            template_bigrams, width = (
                set(itertools.pairwise(template.split())),
                len(template.split()) - 1,
            )
            windows = [
                set(bigrams),
                *(set(bigrams[i : i + width]) for i in range(len(bigrams) - width + 1)),
            ]
            candidates += [
                (
                    -2
                    * len(window & template_bigrams)
                    / (len(window) + len(template_bigrams)),
                    -len(template_bigrams),
                    name,
                )
                for window in windows
            ]
        negated_dice, _, name = min(candidates)
        return (name, -negated_dice) if -negated_dice >= min_dice else (None, None)

    rows = list(enumerate(perturb(template) for _, template in templates * 15))
    matches = scan_licenses(texts(spark, rows), templates, min_dice)
    assert collect_sorted(matches.drop("licenses")) == collect_sorted(
        (doc_id, *find_best_match(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(texts(spark, [])).collect() == []


def test_report_detects_declared_licenses_without_python_workers(
    spark, standard_tables
):
    license_phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "under the MIT License",
    }
    report = queries.document_licenses(spark, standard_tables)
    docs = read_table(spark, standard_tables, "documents").collect()
    expected = [
        (
            doc.doc_id,
            [name for name, phrase in license_phrases.items() if phrase in doc.text],
        )
        for doc in docs
    ]
    assert collect_sorted(report.select("doc_id", "licenses")) == collect_sorted(
        expected
    )
    assert not uses_python_workers([get_query_plan(report)])
    assert "NestedLoop" not in get_query_plan(report)
