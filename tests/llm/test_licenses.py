"""Tests for license expressions, notices and SPDX tags. All notices are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    in_order,
    make_edge_case_documents,
    prose,
    table,
    collect_sorted_tuples,
)
from tillwatch.llm import queries
from tillwatch.llm.license_expressions import (
    RESTRICTION_SCORES,
    MalformedExpression,
    evaluate,
    to_postfix,
)
from tillwatch.llm.licenses import PHRASES, scan_licenses
from tillwatch.llm.queries_sql import BASE_LICENSE_PHRASES


def test_operator_precedence_and_parentheses():
    assert to_postfix("a OR b and c WITH d Or e") == "a b c d with and or e or".split()
    assert to_postfix("((a or b))and(c)") == "a b or c and".split()


@pytest.mark.parametrize(
    "expression, labels, restriction",
    [
        ("MIT OR GPL-3.0-or-later", {"mit", "gpl"}, RESTRICTION_SCORES["mit"]),
        (
            "MIT OR Apache-2.0 AND AGPL-3.0",
            {"mit", "apache", "agpl"},
            RESTRICTION_SCORES["mit"],
        ),
        (
            "(MIT OR Apache-2.0) AND AGPL-3.0",
            {"mit", "apache", "agpl"},
            RESTRICTION_SCORES["agpl"],
        ),
        (
            "GPL-2.0+ WITH Classpath-exception-2.0",
            {"gpl"},
            0.75 * RESTRICTION_SCORES["gpl"],
        ),
        (
            "CC-BY-NC-SA-4.0 AND Mitten",
            {"cc-by-nc", "unknown"},
            RESTRICTION_SCORES["cc-by-nc"],
        ),
    ],
)
def test_evaluate_returns_labels_and_restriction(expression, labels, restriction):
    assert evaluate(expression) == (labels, restriction)


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "OR MIT", "(MIT", "MIT)", "()", "MIT ISC", "(a or b) with c"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpression):
        evaluate(expression)


def joined(parts):
    """Combine two (text, compliance options) pairs with an operator, parenthesizing AND operands that contain OR."""
    (left, left_options), operator, (right, right_options) = parts
    if operator == "OR":
        return f"{left} OR {right}", left_options + right_options
    operands = [
        f"({operand})" if " OR " in operand else operand for operand in (left, right)
    ]
    return " and ".join(operands), [a + b for a in left_options for b in right_options]


SINGLE_LICENSES = [
    (f"{family.upper()}-2.0{exception}", [[RESTRICTION_SCORES[family] * factor]])
    for family in ("mit", "mpl", "gpl", "agpl", "cc0")
    for exception, factor in (("", 1), (" WITH some-exception", 0.75))
]
EXPRESSIONS = st.recursive(
    st.sampled_from(SINGLE_LICENSES),
    lambda operand: st.tuples(operand, st.sampled_from(["AND", "OR"]), operand).map(
        joined
    ),
    max_leaves=12,
)


@given(EXPRESSIONS)
@settings(deadline=None)
def test_restriction_matches_least_restrictive_compliance_option(expression):
    text, options = expression
    assert evaluate(text).restriction == min(map(max, options))


def test_notices_match_brute_force(spark):
    rng = random.Random(1)
    parts = [*PHRASES, *" ".join(PHRASES).split(), "é", "x"]
    texts = [
        "".join(rng.choice(parts).title() + rng.choice(" -\n") for _ in range(30))
        for _ in range(60)
    ]
    for scan in scan_licenses(table(spark, list(enumerate(texts)))).collect():
        words = re.findall(r"\w+", texts[scan.doc_id].lower())
        candidates = [(i, phrase) for phrase in PHRASES for i in range(len(words))]
        expected = [
            (i, phrase)
            for i, phrase in candidates
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert sorted(
            (finding.word, finding.text) for finding in scan.findings
        ) == sorted(expected)


def test_spdx_tags_are_parsed_to_end_of_line_or_comment(spark):
    text = "é /* SPDX-License-Identifier: (MIT OR GPL-2.0) */ x\n<!-- spdx-license-identifier: ISC AND --> MIT License"
    (scan,) = scan_licenses(table(spark, [(1, text)])).collect()
    assert [(f.word, f.kind, f.text, f.labels) for f in scan.findings] == [
        (1, "tag", "(MIT OR GPL-2.0)", ["gpl", "mit"]),
        (10, "tag", "ISC AND", ["unknown"]),
        (15, "notice", "mit license", ["mit"]),
    ]
    assert (scan.labels, scan.score) == (
        ["gpl", "mit", "unknown"],
        RESTRICTION_SCORES["unknown"],
    )


def test_base_phrases_match_reference_sql(spark, sample_data, tmp_path):
    rows = [
        (1000, "CC-BY cc_by; acc by, cc byé ALL\nrights  Reserved"),
        *make_edge_case_documents(2000),
    ]
    rows.append((1001, f"{prose(6, 20_000)} General Public License"))
    sample = pq.read_table(
        sample_data / "sf0.001" / "documents.parquet", columns=["doc_id", "text"]
    )
    documents = pa.concat_tables(
        [sample, pa.table(list(zip(*rows)), schema=sample.schema)]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = (
        duckdb.connect().register("documents", documents).sql(BASE_LICENSE_PHRASES)
    )
    report = queries.license_report(spark, str(tmp_path))
    assert collect_sorted_tuples(report.select(expected.columns)) == in_order(
        expected.fetchall()
    )
    for row in report.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)


def test_empty_table(spark):
    assert scan_licenses(table(spark, [])).collect() == []
