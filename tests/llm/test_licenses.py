"""Tests for license detection on synthetic text with license notices and near matches."""

import random
import textwrap

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_extra_columns
from tillstream.llm import plans
from tillstream.llm.license_templates import TEMPLATES, LicenseTemplate
from tillstream.llm.licenses import LicenseScanner, scan_licenses

LICENSE_BY_NOTICE = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}
MIT_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def detect_licenses(scanner, text):
    return [notice["license"] for notice in scanner.scan(text)]


def test_compression_ranking_matches_exhaustive_alignment(scanner):
    exhaustive_scanner = LicenseScanner(winners=len(TEMPLATES))
    for seed, template in enumerate(TEMPLATES):
        comment = textwrap.indent(
            textwrap.fill(" ".join(template.text.split()), 50), " * "
        )
        text = f"{prose(seed, 90)}\n{comment}\n{prose(seed, 90, 'bb')}"
        assert (
            detect_licenses(scanner, text)
            == detect_licenses(scanner, comment)
            == [template.license]
        )
        assert seed % 8 or scanner.scan(text) == exhaustive_scanner.scan(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Distributed under the terms of the GPLv2.", ["GPL-2.0"]),
        ("LICENCED UNDER THE MIT LICENCE", ["MIT"]),
        (
            "Licensed under a Creative Commons Attribution-NoDerivs 3.0 License",
            ["CC-BY-ND-3.0"],
        ),
        ("This file is not licensed under the MIT License.", []),
        ("Licensed under the GNU General Public License, version 9.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("The driving license lay under the seat. Some rights reserved.", []),
        (MIT_TEXT.replace("is hereby", "is not hereby"), []),
        (MIT_TEXT.replace("any person", "anybody"), ["MIT"]),
    ],
    ids=range(9),
)
def test_tolerates_minor_edits_unless_meaning_changes(scanner, text, expected):
    assert detect_licenses(scanner, text) == expected


def test_notice_reports_span_and_differences(scanner):
    text = "😀 Hello.\nReleased under MIT License. Bye."
    [notice] = scanner.scan(text)
    assert text[notice["start"] : notice["end"]] == "Released under MIT License"
    assert notice["differences"] == [("licensed", "released"), ("the", None)]
    assert notice["bytes_saved"] > 0


@pytest.mark.parametrize(
    "notice", ["All rights reserved.", "Released under the MIT License."]
)
def test_detects_short_notice_in_compressible_text(scanner, notice):
    syllables = "th he in er an re on at en nd ti es or ed ing ly st sh ea ou".split()
    for seed in range(400):
        rng = random.Random(seed)
        prefix = " ".join(
            "".join(rng.choices(syllables, k=3)) for _ in range(seed % 40)
        )
        assert detect_licenses(scanner, f"{prefix}.\n{notice}") == [
            LICENSE_BY_NOTICE[notice]
        ], seed


def test_detects_all_consecutive_notices(scanner):
    assert (
        detect_licenses(scanner, "\n".join([*LICENSE_BY_NOTICE] * 25))
        == [*LICENSE_BY_NOTICE.values()] * 25
    )


def test_selects_most_restrictive_license_grant(spark):
    texts = [
        "All rights reserved. Released under the MIT License.",
        " ".join(LICENSE_BY_NOTICE),
        "Copyright.",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        (9, f"{prose(0, 60_000)} All rights reserved."),
    ]
    scanned_rows = scan_licenses(
        with_extra_columns(documents(spark, rows), "license", "_record")
    ).collect()
    assert [
        (row.license, row.license_category, len(row.licenses)) for row in scanned_rows
    ] == [
        *[(None, None, 0)] * len(EDGE_CASE_ROWS),
        ("MIT", "permissive", 2),
        ("CC-BY-NC-4.0", "restricted", 5),
        (None, None, 0),
        ("All-Rights-Reserved", "reserved", 1),
    ]
    assert {row["_record"] for row in scanned_rows} == {"mine"}


def test_custom_templates_require_matching_cue(no_docs):
    custom_templates = [
        LicenseTemplate("House", "restricted", "For the eyes of staff members alone")
    ]
    text = "for the eyes of our staff members alone"
    assert detect_licenses(LicenseScanner(custom_templates, "staff"), text) == ["House"]
    assert (
        scan_licenses(no_docs, templates=custom_templates, cues="staff").collect() == []
    )
    with pytest.raises(ValueError, match="House"):
        LicenseScanner(custom_templates)


def test_corpus_licenses_match_substring_search(spark, corpus_dir, corpus):
    actual = {
        row.doc_id: row.licenses
        for row in plans.license_scan(spark, corpus_dir).collect()
    }
    assert any(actual.values()) and actual == {
        doc["doc_id"]: sorted(
            name for notice, name in LICENSE_BY_NOTICE.items() if notice in doc["text"]
        )
        for doc in corpus
    }
