"""Tests that secrets are reported at exact offsets and each (blob, rule) pair is scanned once."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from orderloom.llm.queries import secret_findings
from orderloom.llm.secrets import RULES, SecretRule, scan_secrets, secret_ledger_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    read_column_by_doc_id,
    with_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows

# All credentials in this file are fake test values.
HEX_KEY = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
SECRET_EDGE_CASES = [
    f'😀 é Token = "{HEX_KEY}" and {ACCESS_KEY}x',
    "token=secret: abcdefgh, password:short, API_KEY':  'abc/+=._-1",
    f"AKIA12345678901 AKIA123456789012 {HEX_KEY[1:]} {HEX_KEY.upper()} g{HEX_KEY}fg",
    "toKen=abcdefghij passwd\t=abcdefghij",
    f"{HEX_KEY} " * 3000,
]


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def ledger(spark, tmp_path):
    return secret_ledger_table(spark, tmp_path / "ledger")


def test_query_matches_reference_regexes(spark, medium_data, tmp_path):
    texts = [
        *read_column_by_doc_id(medium_data, "documents", "text").values(),
        *SECRET_EDGE_CASES,
        None,
    ]
    expected = []
    for doc_id, spans in enumerate(map(base_spans, texts)):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (serialized.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    data_dir = write_corpus(tmp_path, list(enumerate(texts)))
    assert_same_rows(collect_rows(secret_findings(spark, data_dir)), expected)


def test_detects_additional_secret_formats(spark, ledger):
    samples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n",
        "web_token": ".".join(["eyJ" + "a" * 12, "eyJ" + "b" * 12, "c" * 12]),
        "url_password": "://someone:made-up@",
        "service_token": "ghp_" + "x" * 36,
    }
    docs = documents(spark, [(0, f"(see){sample}!") for sample in samples.values()])
    expected = [([(kind, 5, 5 + len(sample))],) for kind, sample in samples.items()]
    assert_same_rows(
        collect_rows(scan_secrets(docs, ledger).select("secrets")), expected
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def scan(rows: list[tuple], rules) -> list[tuple]:
        versions_df = make_df(spark, rows, "doc_id bigint, path string, text string")
        return sorted(
            collect_rows(
                scan_secrets(versions_df, ledger, rules).select("path", "secrets.kind")
            )
        )

    def count_scanned_pairs() -> int:
        return ledger.read().select(F.explode("rules")).count()

    old_rule = SecretRule("pin", "pin [0-9]{4}")
    new_rule = SecretRule("pin", "pin [0-9]{6}")
    history = [
        (1, "a@1", f"{HEX_KEY} pin 1234"),
        (2, "a@2", "clean"),
        (3, "b@1", "clean"),
    ]
    assert scan(history, [RULES[2], old_rule]) == [
        ("a@1", ["hex", "pin"]),
        ("a@2", []),
        ("b@1", []),
    ]
    assert count_scanned_pairs() == 4

    duplicate = (4, "c@1", history[0][2])
    assert scan([duplicate], [RULES[2], old_rule]) == [("c@1", ["hex", "pin"])]
    assert count_scanned_pairs() == 4

    next_batch = [duplicate, (5, "d@1", "pin 123456")]
    assert scan(next_batch, [RULES[2], new_rule]) == [
        ("c@1", ["hex"]),
        ("d@1", ["pin"]),
    ]
    assert count_scanned_pairs() == 4 + 1 + 2


def test_handles_edge_case_rows(spark, ledger, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, f"{text} {ACCESS_KEY}") for doc_id, text in EDGE_CASE_ROWS),
    ]
    findings_df = scan_secrets(with_colliding_columns(documents(spark, rows)), ledger)
    expected = [(doc_id, base_spans(text)) for doc_id, text in rows]
    assert_same_rows(collect_rows(findings_df.select("doc_id", "secrets")), expected)
    assert_columns_pass_through(findings_df, "blob secrets")


def test_empty_input_leaves_ledger_unchanged(spark, ledger):
    assert collect_rows(scan_secrets(documents(spark, []), ledger)) == []
    assert ledger.next_batch() == 0
