"""Test license detection rules, the keyword prefilter and the resolution of overlapping matches."""

import random
import re
import re._parser as regex_syntax
import unicodedata

from millrace.llm import queries
from millrace.llm.license_rules import NAME, RULES, STOCK_PHRASES, VERSION, Rule
from millrace.llm.licenses import scan_licenses
from tests.llm import plain
from tests.support import assert_rows, stored_rows

# Synthetic license notices and their expected labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License": ["lgpl"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3"
    " of the License, or (at your option) any later version": ["agpl-3.0"],
    "Photo: CC BY-NC-SA 4.0.\nText: CC-BY": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Copyright (c) 2021 Nobody. ALL RIGHTS\tRESERVED": ["copyright", "reserved"],
    "This file is not licensed under the GNU General Public License.": [],
    "Er kam mit dem Hund, and Tom accby the occ by chance": [],
    "all rights reservedé": [],
    # Negations and SPDX expressions.
    "Not released under MIT; Apache License 2.0 applies.": ["apache-2.0"],
    "No longer distributed under the GNU Lesser General Public License; BSD 3-Clause now.": [
        "bsd-3-clause"
    ],
    "Not covered by GPLv3. ISC License.": ["isc"],
    "This song is not yet in the public domain.": [],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache-2.0", "mit"],
    "// SPDX-License-Identifier: (MIT-0 AND Zlib) OR BSD-2-Clause OR ISC": [
        "bsd-2-clause",
        "isc",
        "mit-0",
        "zlib",
    ],
    "SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0": [
        "classpath-exception",
        "gpl-2.0",
    ],
    # Non-ASCII punctuation.
    "See the “MIT License”.": ["mit"],
    "©2021 Acme Corp": ["copyright"],
    "Apache\u00a0License\u00a02.0 — «CC\u202fBY\u2011SA»": ["apache-2.0", "cc-by-sa"],
    # One notice for each remaining license family.
    "Alle Rechte vorbehalten.": ["reserved"],
    "Tous droits réservés.": ["reserved"],
    "Todos los derechos reservados.": ["reserved"],
    "Available under the MIT-0 license.": ["mit-0"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "mpl-2.0"
    ],
    "Made available under the Eclipse Public License v2.0.": ["epl-2.0"],
    "The typeface comes with the SIL Open Font License, Version 1.1.": ["ofl-1.1"],
    "Map data is offered under the Open Database License (ODbL).": ["odbl"],
    "Quelle: Datenlizenz Deutschland – Namensnennung": ["dl-de"],
    "Marked with CC0 1.0 Universal.": ["cc0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "Redistribution and use in source and binary forms, with or without modification, are permitted": [
        "bsd"
    ],
    "Use is governed by the Business Source License.": ["busl"],
    "No part of this book may be reproduced. For educational use only.": [
        "no-copying",
        "research-only",
    ],
    "This page may not be used to train AI.": ["no-ai-training"],
    # Ordinary sentences that contain keywords but must not get a label.
    "She studied at MIT and flew an Apache; the general public saw her artistic license as a fault.": [],
    "The study released MIT figures on the eclipse, and all tables are reserved under the oak.": [],
    "Finanzierung mit 0 % Zinsen": [],
    "Der General kam mit 2,0 Promille, alle Rechte der Gäste blieben gewahrt.": [],
    "La porte est ouverte, l'art est libre et les droits de l'homme sont pour tous.": [],
    "El general habló de los derechos de todos y de los asientos reservados.": [],
}


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate a random string that matches a rule's regex pattern."""

    def render_nodes(nodes) -> str:
        return "".join(render_node(str(opcode), value) for opcode, value in nodes)

    def render_node(opcode, value) -> str:
        match opcode:
            case "LITERAL":
                return chr(value)
            case "RANGE":
                return chr(rng.randint(*value))
            case "CATEGORY":
                return "7"
            case "IN":
                return render_nodes([rng.choice(value)])
            case "BRANCH":
                return render_nodes(rng.choice(value[1]))
            case "SUBPATTERN":
                return render_nodes(value[3])
        return "".join(
            render_nodes(value[2])
            for _ in range(rng.randint(value[0], min(value[1], value[0] + 2)))
        )

    return render_nodes(regex_syntax.parse(pattern))


def reference_matches(text, rules=RULES) -> list[tuple]:
    """Run every rule without the keyword prefilter and resolve overlaps by comparing all pairs of matches."""
    categories = ((char, unicodedata.category(char)) for char in text or "")
    cleaned = "".join(
        " " if category.startswith(("P", "Z", "Cf")) or char in "®™" else char
        for char, category in categories
    )
    normalized = " ".join(plain.normalized_words(cleaned.replace("©", " © ")))
    matches = [
        (
            normalized[: match.start()].count(" "),
            normalized[: match.end()].count(" "),
            index,
            rule.priority,
            rule.label,
        )
        for index, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
        if not rule.context
        or re.search(f"(?:{rule.context})$", normalized[: match.start()])
    ]

    def suppresses(other, current) -> bool:
        if other[3] != current[3]:
            return (
                other[3] > current[3]
                and other[0] <= current[1]
                and other[1] >= current[0]
            )
        return (
            other[2] < current[2]
            if other[:2] == current[:2]
            else other[0] <= current[0] and other[1] >= current[1]
        )

    return sorted(
        (*current, any(suppresses(other, current) for other in matches))
        for current in matches
    )


def test_rule_matches_contain_keyword_and_are_unchanged_by_normalization():
    rng = random.Random(1)
    assert len(RULES) >= 200
    for rule in RULES:
        for text in {generate_matching_text(rule.pattern, rng) for _ in range(40)}:
            assert plain.normalized_words(text) == text.split(" "), (rule, text)
            assert rule.keyword in (
                generate_matching_text(rule.context, rng) + text
            ).split(" "), (rule, text)


def test_assigns_most_specific_label(spark):
    docs_df = plain.create_dataframe(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(NOTICES)]
    )
    result_df = scan_licenses(docs_df)
    assert (
        dict(zip(NOTICES, (row.labels for row in sorted(result_df.collect()))))
        == NOTICES
    )
    assert all(
        (row.score > 0) == bool(row.labels) and row.score <= 1
        for row in result_df.collect()
    )


def test_prefiltered_scan_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            " ".join(
                generate_matching_text(rule.pattern, rng)
                for rule in rng.choices(RULES, k=30)
            ),
            "",
        )
        for doc_id in range(40)
    ]
    rows += [
        *plain.EDGE_CASE_DOCS,
        *((doc_id, text, "") for doc_id, text in enumerate(NOTICES, 100)),
    ]
    result_rows = scan_licenses(
        plain.with_conflicting_columns(plain.create_dataframe(spark, rows))
    ).collect()
    expected = [
        (doc_id, len(plain.normalized_words(text)), reference_matches(text))
        for doc_id, text, _ in rows
    ]
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.matches))) for row in result_rows
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_rule_order_breaks_ties_and_priority_overrides_length(spark):
    rules = [
        Rule(NAME, "first", "a", "a b"),
        Rule(NAME, "second", "b", "a b"),
        Rule(VERSION, "short", "x", "x"),
    ]
    rules.append(Rule(NAME, "long", "x", "w x y"))
    assert scan_licenses(
        plain.create_dataframe(spark, [(1, "A, b; w x y", "")]), rules
    ).first().labels == ["first", "short"]


def test_long_text_with_many_notices_and_empty_input(spark):
    (row,) = scan_licenses(
        plain.create_dataframe(
            spark, [(1, "CC BY-SA. " * 20_000 + "the end: MIT license", "")]
        )
    ).collect()
    assert (len(row.matches), row.matches[-1].first_word, row.labels) == (
        40_001,
        60_002,
        ["cc-by-sa", "mit"],
    )
    assert scan_licenses(plain.create_dataframe(spark, [])).collect() == []


def test_stock_phrase_matching_does_not_split_on_unicode_punctuation(spark):
    (row,) = scan_licenses(
        plain.create_dataframe(spark, [(1, "a—b “CC BY” or CC BY", "")])
    ).collect()
    assert (row.n_words, [match.first_word for match in row.stock_phrases]) == (6, [4])
    assert [match.first_word for match in row.matches] == [2, 5]


def test_query_counts_stock_phrases_without_python_udfs(spark, odd_dir):
    expected = []
    for row in stored_rows(odd_dir, "documents"):
        words = plain.normalized_words(row["text"])
        matches = {
            start: label
            for label, _, phrase in STOCK_PHRASES
            for start, ngram in enumerate(plain.ngrams(words, len(phrase.split())))
            if ngram == tuple(phrase.split())
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    result_df = queries.license_labels(spark, odd_dir)
    assert_rows(result_df.drop("labels", "score"), expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in result_df.collect()
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
