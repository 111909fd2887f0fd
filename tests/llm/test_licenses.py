"""Tests for license detection. All license notices are synthetic test data."""

import re

import pytest

from finloom.llm import queries
from finloom.llm.license_expressions import ExpressionError, evaluate, to_postfix
from finloom.llm.licenses import COMMON_NOTICES, NOTICES, LicenseScanner, scan_licenses
from tests.llm.samples import make_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal, rows


@pytest.mark.parametrize(
    ("expression", "restriction", "families"),
    [
        ("MIT OR GPL-2.0+", 0.1, "gpl mit"),
        ("MIT and GPL-3.0-only", 0.7, "gpl mit"),
        ("MIT OR Apache-2.0 AND GPL-2.0", 0.1, "apache gpl mit"),
        ("(MIT OR Apache-2.0) AND GPL-2.0", 0.7, "apache gpl mit"),
        (
            "CC0-1.0 AND GPL-2.0 WITH Classpath-exception-2.0",
            0.525,
            "gpl public-domain",
        ),
        ("((CC-BY-NC-SA-4.0))OR(LicenseRef-Own)", 0.9, "cc-by-nc unknown"),
        ("(" * 5_000 + "LGPL-2.1-or-later" + ")" * 5_000, 0.5, "lgpl"),
    ],
    ids=range(7),
)
def test_expressions_follow_operator_precedence(expression, restriction, families):
    assert evaluate(to_postfix(expression)) == (
        pytest.approx(restriction),
        set(families.split()),
    )


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "MIT OR",
        "AND MIT",
        "MIT GPL",
        "(MIT",
        "MIT)",
        "()",
        "MIT) OR (GPL",
        "(MIT OR GPL) WITH x",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ExpressionError):
        evaluate(to_postfix(expression))


@pytest.mark.parametrize(
    ("text", "expressions", "labels", "score"),
    [
        (
            "é /* SPDX-License-Identifier: MIT OR GPL-2.0+ */ int x;",
            ["MIT OR GPL-2.0+"],
            ["gpl", "mit"],
            0.1,
        ),
        (
            "<!-- spdx-license-identifier: 0BSD-->\n# SPDX-License-Identifier: MPL-2.0\r\nx",
            ["0BSD", "MPL-2.0"],
            ["bsd", "mpl"],
            0.4,
        ),
        (
            "SPDX-License-Identifier: MIT AND\nMIT License",
            ["MIT AND"],
            ["mit", "unknown"],
            0.9,
        ),
        ("the GNU Lesser General\nPublic License", [], ["gpl", "lgpl"], 0.5),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            [],
            ["cc-by-nc", "proprietary"],
            1.0,
        ),
        ("permit licenses, émit license", [], [], 0.0),
    ],
)
def test_scanner_detects_spdx_tags_and_notices(text, expressions, labels, score):
    assert LicenseScanner(NOTICES).scan(text.encode())[2:] == (
        expressions,
        labels,
        score,
    )


def test_report_finds_all_occurrences_of_common_notices(spark, tmp_path):
    texts = [
        "MIT license mit_LICENSE. mit",
        "x apache\n\n-license general public license",
        "mit license " * 9_000,
    ]
    records = [*make_edge_case_rows(), *enumerate(texts, 100)]
    make_documents_df(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in records:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            position: label
            for phrase, label in COMMON_NOTICES.items()
            for position in range(len(words))
            if words[position : position + len(phrase.split())] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
                labels,
                labels,
            )
        )
    assert_rows_equal(
        queries.license_report(spark, str(tmp_path)).drop("score"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(scan_licenses(make_documents_df(spark, []), keep=["doc_id", "score"]))
        == []
    )
