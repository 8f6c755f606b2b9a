"""Tests that licence detection matches equivalent wording and rejects altered terms."""

from __future__ import annotations

import textwrap
from pathlib import Path

import pytest

from daybook.llm.columns import create_literal_df
from daybook.llm.license_catalog import iter_builtin_licenses
from daybook.llm.licenses import CATALOG_SCHEMA, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    records,
    with_conflicting_columns,
)


def get_license_text(license_id):
    return next(
        entry["text"]
        for entry in iter_builtin_licenses()
        if entry["license"] == license_id
    )


def run_license_scan(spark, rows, catalog=None):
    docs = with_conflicting_columns(documents(spark, rows), "license", "category")
    return {
        row.pop("doc_id"): tuple(row.values())
        for row in records(scan_licenses(docs, catalog))
    }


def test_detects_licenses_in_full_texts_paragraphs_and_lines(spark):
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    mit_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace("NONINF", "NON-INF")
        .swapcase()
    )
    comment_block = textwrap.indent(
        textwrap.fill(mit_variant, 50, break_on_hyphens=False), " * "
    )
    unknown = ([], "unknown", False)
    # The copyright holders are fictitious.
    cases = {
        f"/* Copyright (c) 2019 Example Ltd\n{comment_block} */": (
            ["MIT"],
            "permissive",
            True,
        ),
        "© 2001 A. Nobody\r\nAll rights reserved.\r\n"
        + bsd.replace("1. ", "* ").replace("HOLDER OR", "OWNER OR"): (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        mit.replace("free of charge", "for a fee"): unknown,
        "Intro.\n\nLicenced under the\nApache Licence, v2.0\n\nMore.": (
            ["Apache-2.0"],
            "permissive",
            False,
        ),
        "Text\n// SPDX-License-Identifier: MIT\nLicensed under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
            False,
        ),
        "A\nThis work is licensed under the GNU General Public License, version 3.": (
            ["GPL-3.0"],
            "copyleft",
            False,
        ),
        "It was never released under the MIT License.": unknown,
    }
    result = run_license_scan(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    assert result == {
        **dict(enumerate(cases.values())),
        **{doc_id: unknown for doc_id, _ in EDGE_CASE_ROWS},
    }


def test_matches_long_licenses_by_digest(spark):
    license_dir = Path("/usr/share/common-licenses")
    if not license_dir.is_dir():
        pytest.skip("this system ships no licence texts")
    files = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "MPL-2.0": "MPL-2.0",
    }
    texts = (
        (license_dir / name).read_text().upper().replace("LICENSE", "LICENCE")
        for name in files
    )
    result = run_license_scan(spark, enumerate(texts))
    for doc_id, license_id in enumerate(files.values()):
        licenses, _, is_license_text = result[doc_id]
        assert licenses == [license_id] and is_license_text


def test_supports_custom_catalog(spark):
    entry = {
        "license": "House",
        "category": "in_house",
        "text": "Staff & friends only.",
    }
    catalog = create_literal_df(spark, [entry], CATALOG_SCHEMA)
    rows = [(1, "STAFF AND FRIENDS ONLY\nHello"), (1, "a second text of this id")]
    assert run_license_scan(spark, rows, catalog) == {1: (["House"], "in_house", False)}
    assert run_license_scan(spark, [], catalog) == {}
