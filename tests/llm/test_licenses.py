"""Tests for license detection: rank templates by compression, then verify the wording."""

import textwrap

import pytest

from chalkbook.llm import licenses, queries
from chalkbook.llm.inputs import read_documents
from chalkbook.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_KEYWORDS,
    LicenseTemplate,
    build_standard_templates,
)
from chalkbook.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.samples import (
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

TEMPLATES = build_standard_templates()
NOTICES = {
    template.license: template.text
    for template in sorted(TEMPLATES, key=lambda t: len(t.text))
}

LICENSE_STATEMENTS = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, LICENSE_KEYWORDS, tolerance=0.15)


def found(scanner: LicenseScanner, text: str) -> list[str]:
    return [finding.license for finding in scanner.findings(text)]


def test_detects_every_template_embedded_in_text(scanner):
    for i, template in enumerate(TEMPLATES):
        prefix = random_text(i, 60).replace(".", "")
        suffix = random_text(-i, 60).replace(".", "")
        assert found(scanner, f"{prefix} {template.text} {suffix}") == [
            template.license
        ]


def test_compression_ranking_matches_exhaustive_search(scanner, monkeypatch):
    text = " ".join(
        f"{random_text(i, i % 9)} {template.text}"
        for i, template in enumerate(TEMPLATES[::3])
    )
    findings = scanner.findings(text)
    monkeypatch.setattr(licenses, "_WINNING_SHARE", float("-inf"))
    assert findings == LicenseScanner(
        TEMPLATES, LICENSE_KEYWORDS, tolerance=0.15
    ).findings(text)
    assert [finding.license for finding in findings] == [
        template.license for template in TEMPLATES[::3]
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "distributed under the terms of the GNU Lesser General Public Licence, v2.1",
            ["LGPL-2.1"],
        ),
        ("Licensed under GPLv2", ["GPL-2.0"]),
        ("LICENSED UNDER CC-BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("This is not released under the MIT License.", []),
        ("A driving license is needed, and the software is at MIT.", []),
        (NOTICES["MIT"].replace("is hereby granted", "is not hereby granted"), []),
        (NOTICES["MIT"].replace("to use,", "to non-commercial use,"), []),
    ],
)
def test_detection_depends_on_exact_wording(scanner, text, expected):
    assert found(scanner, text) == expected


def test_reports_span_and_diff_for_rewrapped_notice(scanner):
    notice = textwrap.indent(
        textwrap.fill(NOTICES["MIT"].replace("any person", "any individual"), 60), " * "
    )
    text = f"İ {random_text(1, 40)}\n\n{notice}\n\n{random_text(2, 40)}"
    [finding] = scanner.findings(text)
    assert (finding.license, finding.missing, finding.added) == (
        "MIT",
        ["person"],
        ["individual"],
    )
    assert text[finding.start : finding.end] == notice.strip(" *.")


def test_handles_edge_case_documents(spark):
    long_text = (
        f"{random_text(3, 50_000)} All rights reserved. Released under the ISC License."
    )
    docs = with_conflicting_columns(
        documents(spark, [None, "", "license " * 5000, long_text]), "license"
    )
    rows = sorted(scan_licenses(docs.union(docs)).collect(), key=lambda row: row.doc_id)
    assert [row.license for row in rows] == [None] * 6 + ["ISC"] * 2
    assert [[finding.license for finding in row.findings] for row in rows[5:7]] == [
        [],
        [ALL_RIGHTS_RESERVED, "ISC"],
    ]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_supports_custom_templates(spark):
    custom_template = LicenseTemplate(
        "Gym-1.0", "Members may share this programme with other members of the gym"
    )
    docs = documents(
        spark,
        [f"Squats first. {custom_template.text}.", "Released under the MIT License."],
    )
    assert collect_by_id(
        scan_licenses(docs, [custom_template], cues=["members"]), "license"
    ) == ["Gym-1.0", None]


def test_query_finds_expected_licenses_in_sample_documents(spark, sample_dir):
    texts = collect_by_id(read_documents(spark, sample_dir), "text")
    expected = [
        {name for statement, name in LICENSE_STATEMENTS.items() if statement in text}
        for text in texts
    ]
    findings = collect_by_id(queries.document_licenses(spark, sample_dir), "findings")
    assert [
        {finding.license for finding in doc_findings} for doc_findings in findings
    ] == expected
    assert sum(map(len, expected)) > 10
