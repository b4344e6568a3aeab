from __future__ import annotations

import re
import textwrap
from collections import Counter
from itertools import combinations_with_replacement, pairwise
from random import Random

import pytest

from abasto.llm import queries
from abasto.llm.licenses import TEMPLATES, Template, scan_licenses
from abasto.llm.licenses.scan import TemplateIndex, NormalizedTemplate
from abasto.llm.licenses.wording import normalize_words
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    corpus,
    sample_rows,
)

INDEX = TemplateIndex(TEMPLATES, 0.85)
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def detect_license_names(text: str) -> list[str]:
    return [match.license for match in INDEX.matches(text)]


def get_full_license_text(name: str) -> str:
    return max(
        (text for license_name, text in TEMPLATES if license_name == name), key=len
    )


def test_each_embedded_template_matches_only_its_own_license():
    for name, template_text in TEMPLATES:
        lines = textwrap.fill(
            template_text, 50, break_on_hyphens=False, break_long_words=False
        )
        comment = textwrap.indent(lines, " * ")
        text = f"Some code of ours.\n{comment.replace('License', 'LICENCE')}\nimport this\n"
        assert [(match.license, match.dice) for match in INDEX.matches(text)] == [
            (name, 1.0)
        ]


def find_matches_brute_force(
    text: str, templates: list[NormalizedTemplate], threshold: float
) -> list[tuple]:
    """Compare every contiguous span of lines and of words against every template."""

    def remove_overlaps(candidates: list[tuple]) -> list[tuple]:
        non_overlapping = []
        for match in candidates:
            if all(
                match[3] <= other[2] or other[3] <= match[2]
                for other in non_overlapping
            ):
                non_overlapping.append(match)
        return non_overlapping

    line_ranges = combinations_with_replacement(re.finditer(".+", text), 2)
    spans = ((first.start(), last.end()) for first, last in line_ranges)
    bigrams_by_span = {
        span: Counter(pairwise(text[slice(*span)].split())) for span in spans
    }
    fuzzy_matches, exact_matches = [], []
    for template in templates:
        candidates = []
        for span, bigrams in bigrams_by_span.items():
            shared = (bigrams & template.bigrams).total()
            total = bigrams.total() + template.size
            if 2 * shared / total >= threshold:
                candidates.append(
                    (total - 3 * shared, template.license, *span, 2 * shared / total)
                )
        fuzzy_matches += [
            match
            for match in remove_overlaps(sorted(candidates))
            if template.is_stated(text, *match[2:4])
        ]
        occurrences = re.finditer(
            r"(?<!\S)" + r"\s".join(map(re.escape, template.words)) + r"(?!\S)", text
        )
        valid_spans = (
            match.span()
            for match in occurrences
            if template.is_stated(text, *match.span())
        )
        exact_matches += [
            (-template.size, template.license, *span, 1.0) for span in valid_spans
        ]
    selected = remove_overlaps(sorted(fuzzy_matches) + sorted(exact_matches))
    return sorted((match[1:] for match in selected), key=lambda match: match[1])


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_pruned_search_matches_brute_force_on_whole_documents(threshold):
    random = Random(3)
    short_templates = [template for template in TEMPLATES if len(template.text) < 2_000]
    templates = short_templates[:25] + random.sample(short_templates[25:], 100)
    index = TemplateIndex(templates, threshold)
    n_matches = 0
    for _ in range(60):
        lines = []
        for _, template_text in random.choices(templates, k=3):
            words = [
                word
                for word in normalize_words(template_text)
                if random.random() > 0.05
            ]
            words = words[: random.randint(len(words) // 2, 2 * len(words))] + ["here"]
            split_index = random.randrange(len(words))
            lines += [
                words[:split_index],
                words[split_index:],
                ["other", "text"] * random.randrange(2),
            ]
        text = "\n".join(" ".join(line) for line in lines if line)
        assert index.matches(text) == find_matches_brute_force(
            text, index.wordings, threshold
        )
        n_matches += len(index.matches(text))
    assert n_matches > 60


@pytest.mark.parametrize(
    "name",
    ["Apache-2.0", "CC0-1.0", "GPL-1.0", "GPL-3.0", "LGPL-2.0", "LGPL-3.0", "MPL-1.1"],
)
def test_detects_full_license_with_missing_lines_and_no_appendix(name):
    random = Random(1)
    license_lines = (
        get_full_license_text(name).partition("END OF TERMS")[0].splitlines()
    )
    sampled_lines = license_lines[:8] + [
        line for line in license_lines[8:] if random.random() > 0.04
    ]
    assert detect_license_names("Our project\n\n" + "\n".join(sampled_lines)) == [name]


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("This project is made available under the terms of the MIT license.", "MIT"),
        ("The code is distributed under the GNU GPL v3, see COPYING.", "GPL-3.0"),
        ("Released under GPLv2", "GPL-2.0"),
        (
            "It is licensed under version 2.1 of the GNU Lesser General Public License.",
            "LGPL-2.1",
        ),
        (
            "Its use is governed by the 3-clause BSD license that comes with it.",
            "BSD-3-Clause",
        ),
        ("License: Apache-2.0", "Apache-2.0"),
        ("Text is available under CC BY-NC-SA 1.0.", "CC-BY-NC-SA-1.0"),
        ("Licensed under the GPL.", "LicenseRef-GPL"),
        ("SPDX-License-Identifier: MIT-0", "MIT-0"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        (
            "Do not remove this line\nLicensed under the MIT License, not the GPL.",
            "MIT",
        ),
        ("This code is MIT licensed.", "MIT"),
        (
            "Distributed under the terms and conditions of the permissive MIT license.",
            "MIT",
        ),
        ("You may use this software under the terms of the MIT License.", "MIT"),
        ("It is not finished but already under the MIT License.", "MIT"),
        ("This package uses the ISC License.", "ISC"),
        (
            "Its use is governed by a BSD-style license in the LICENSE file.",
            "LicenseRef-BSD",
        ),
        ("Licensed under the new BSD license.", "BSD-3-Clause"),
        ("This library is covered by the GNU GPL v3.", "GPL-3.0"),
        (
            "We license this file to you under the Apache License, Version 2.0.",
            "Apache-2.0",
        ),
        ("Open-sourced under version 2.0 of the Apache License.", "Apache-2.0"),
        ("This software is subject to the Mozilla Public License 2.0.", "MPL-2.0"),
        (
            "Shared under the Creative Commons Attribution-ShareAlike License 4.0.",
            "CC-BY-SA-4.0",
        ),
        ("Licensed under a Creative Commons Attribution License.", "LicenseRef-CC-BY"),
        ("Released under the Unlicense.", "Unlicense"),
        ("You may not use this under the MIT License.", None),
        ("Not covered by the MIT License.", None),
        ("# This file is not\n# released under the MIT License.", None),
        ("The lab is governed by MIT and was covered by MIT News.", None),
        ("The server uses Apache 2 and runs under Apache 2.0.", None),
        ("Offered to you under the Creative Commons Attribution License 5.0.", None),
        ("Not licensed under the MIT License.", None),
        ("This work is not licensed under the Apache License, Version 2.0.", None),
        ("This file is no longer\nreleased under the MIT License.", None),
        ("No part of this work is licensed under CC BY 4.0.", None),
        (
            "This work is licensed under the GNU General Public License, version 4.",
            None,
        ),
        ("This work is licensed under the Eclipse Public License 2.0.", None),
        (
            "Licensed under a Creative Commons Attribution 5.0 International License.",
            None,
        ),
        ("Licensed under CC BY-NC-SA 2.1.", None),
        ("SPDX-License-Identifier: BSD-3-Clause-Clear", None),
    ],
)
def test_detects_paraphrases_but_ignores_negations_and_unknown_versions(notice, name):
    assert detect_license_names(notice) == ([name] if name else [])


def test_ignores_full_license_with_unknown_version():
    assert (
        detect_license_names(get_full_license_text("Apache-2.0").replace("2.0", "3.1"))
        == []
    )


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("licensed under the Apache Licence, version 2.0", "Apache-2.0"),
        ("Released under CC BY-SA 3.0", "CC-BY-SA-3.0"),
        (
            "Licensed under a Creative Commons Attribution-NoDerivs 2.5 Generic License",
            "CC-BY-ND-2.5",
        ),
        ("This work is licensed under the Apache License, Version 1.1", None),
        ("it is not released under the MIT License", None),
        ("it isn't released under the MIT License", None),
    ],
)
def test_inline_notice_matches_only_if_complete_and_not_negated(notice, name):
    text = f"İstanbul Tea & Co | Home | About us | {notice} | Contact | Terms of use"
    actual = [
        (match.license, text[match.start : match.end]) for match in INDEX.matches(text)
    ]
    assert actual == ([(name, notice)] if name else [])


def test_handles_edge_case_rows_and_multiple_licenses_per_document(spark):
    notice = "🙂 Copyright Nobody. All rights reserved.\nReleased under the MIT license"
    texts = notice, f"{LONG_TEXT}\n{notice}", "All rights reserved.\n" * 5_000
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 1)]
    result = collect_checking_passthrough(scan_licenses(corpus(spark, rows)))
    matched_by_id = {row.doc_id: row for row in result if row.matches}
    assert len(result) == len(rows) and sorted(matched_by_id) == [1, 2, 3]
    assert [tuple(match) for match in matched_by_id[1].matches] == [
        ("LicenseRef-All-Rights-Reserved", 20, 40, 1.0),
        ("MIT", 41, 71, 1.0),
    ]
    assert (
        matched_by_id[2].license,
        matched_by_id[2].dice,
        len(matched_by_id[3].matches),
    ) == ("MIT", 1.0, 5_000)


def test_breaks_ties_by_name_and_ignores_templates_without_bigrams():
    templates = [
        Template("b", "for our use only"),
        Template("a", "For our use only!"),
        Template("c", ""),
    ]
    assert [
        match.license
        for match in TemplateIndex(templates, 1).matches("for our use only")
    ] == ["a"]


def test_query_detects_notices_in_sample(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in queries.license_scan(spark, sample).collect()
    }
    assert any(row.license for row in rows_by_id.values())
    for doc_id, text in sample_rows(sample):
        names = {
            match.split(":")[0] for match in rows_by_id[doc_id].matches.split(",")
        } - {""}
        assert {NOTICES[line] for line in text.split("\n") if line in NOTICES} <= names
        assert not names or re.search("(?i)licens|reserved", text)
