"""Tests that pseudonyms are format-preserving, valid, consistent, collision-free and reversible."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderloom.llm.pseudonyms import feistel, pseudonymize, restore
from orderloom.llm.queries import PSEUDONYM_KEY_SETTING, pseudonymized_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    read_column_by_doc_id,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings

# The key and all PII in this file are synthetic test data.
SECRET_KEY = "made-up key"
PII_VALUES = {
    "Zoë.Doe+7@mail.example.org": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "123-45-6789": "ssn",
    "192.0.2.17": "ipv4",
    "010.001.00.255": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
}
PII_NEAR_MISSES = (
    "4111111111111112 GB83WEST12345698765432 666-45-6789 123-00-6789 256.1.1.1 1.2.3.4.5 "
    "2023-02-29 13/13/2020 1899-12-31 0.4111111111111111 a4111111111111111 version 2.0 a@b"
)
SAMPLE_DATES = [
    str(date(1900, 1, 1) + timedelta(n)) for n in (*range(0, 73_049, 61), 73_048)
]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def format_signature(text: str) -> list:
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]


@pytest.fixture(scope="module")
def rewritten(spark):
    texts = [
        *(f"😀 ({value})." for value in PII_VALUES),
        PII_NEAR_MISSES,
        " ".join(SAMPLE_DATES),
    ]
    result_df = pseudonymize(documents(spark, list(enumerate(texts))), SECRET_KEY)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    return sorted(result_df.collect())


@pytest.fixture(scope="module")
def new(rewritten):
    return {value: row.text[3:-2] for value, row in zip(PII_VALUES, rewritten)}


def test_replaces_each_value_and_preserves_format(rewritten, new):
    for (value, pii_type), row in zip(PII_VALUES.items(), rewritten):
        assert row.pii == [(pii_type, 3, 3 + len(value))]
        assert new[value] != value and format_signature(new[value]) == format_signature(
            value
        )


def test_pseudonyms_are_valid(new):
    for value, pii_type in PII_VALUES.items():
        if pii_type == "card":
            luhn_terms = (
                int(d) * (1 + i % 2)
                for i, d in enumerate(reversed(extract_digits(new[value])))
            )
            assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        elif pii_type == "iban":
            rotated = (new[value][4:] + new[value][:4]).replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in rotated)) % 97 == 1
        elif pii_type == "ipv4":
            assert max(map(int, new[value].split("."))) <= 255


def test_pseudonyms_are_consistent_across_documents_and_formats(new):
    assert extract_digits(new["4111 1111 1111 1111"]) == new["4111111111111111"]
    assert extract_digits(new["+1 (202) 555-0143"]) == "1" + extract_digits(
        new["202.555.0143"]
    )
    day = datetime.fromisoformat(new["2024-02-29"])
    assert (new["29.02.2024"], new["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_invalid_near_misses_are_unchanged(rewritten):
    assert (rewritten[-2].text, rewritten[-2].pii) == (PII_NEAR_MISSES, [])


def test_dates_remain_distinct_and_within_range(rewritten):
    days = set(map(date.fromisoformat, rewritten[-1].text.split()))
    assert len(days) == len(SAMPLE_DATES) and all(
        1900 <= day.year <= 2099 for day in days
    )


def test_day_first_dates_remain_unambiguous_and_round_trip(spark):
    days = [day for day in map(date.fromisoformat, SAMPLE_DATES) if day.day > 12]
    text = " ".join(f"{day:%d/%m/%Y}" for day in days)
    pseudonymized_text = (
        pseudonymize(documents(spark, [(1, text)]), SECRET_KEY).first().text
    )
    pseudonymized_days = [
        datetime.strptime(value, "%d/%m/%Y").date()
        for value in pseudonymized_text.split()
    ]
    assert len(set(pseudonymized_days)) == len(days) and all(
        day.day > 12 for day in pseudonymized_days
    )
    assert sum(before == after for before, after in zip(days, pseudonymized_days)) < 3
    assert (
        restore(documents(spark, [(1, pseudonymized_text)]), SECRET_KEY).first().text
        == text
    )


def test_feistel_permutes_mixed_radix_domain_differently_per_key(spark):
    symbols = F.array(*(F.col("id") % radix for radix in (3, 7, 10)))
    permutations = (
        feistel(symbols, F.lit([3, 7, 10]), F.lit(""), key, undo=False) for key in "ab"
    )
    domain, first, second = zip(
        *spark.range(210).select(symbols, *permutations).collect()
    )
    assert sorted(first) == sorted(second) == sorted(domain)
    assert sum(a == b for a, b in zip(first, second)) < 10


def test_edge_case_rows_round_trip(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, f"{text} {', '.join(PII_VALUES)}")
            for doc_id, text in EDGE_CASE_ROWS
        ),
    ]
    pseudonymized_df = pseudonymize(
        with_colliding_columns(documents(spark, rows)), SECRET_KEY
    )
    restored_df = restore(
        pseudonymized_df.withColumn("hidden", F.col("text")), SECRET_KEY
    )
    actual = collect_rows(restored_df.select("doc_id", "text", "hidden", F.size("pii")))
    assert_same_rows([row[:2] for row in actual], rows)
    assert all(
        n == (0 if text == pseudonymized else len(PII_VALUES))
        for _, text, pseudonymized, n in actual
    )
    assert_columns_pass_through(pseudonymized_df, "pii")


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(pseudonymize(documents(spark, []), SECRET_KEY)) == []


def test_replaces_only_pii_in_sample_documents(spark, small_data):
    with settings(spark, {PSEUDONYM_KEY_SETTING: SECRET_KEY}):
        texts = dict(
            collect_rows(
                pseudonymized_documents(spark, small_data).select("doc_id", "text")
            )
        )
    for doc_id, text in read_column_by_doc_id(small_data, "documents", "text").items():
        original_pii = re.findall(r"\S+@\S+|\+1 \S+ \S+|\d+\.\d+\.\d+\.\d+", text)
        assert not any(value in texts[doc_id] for value in original_pii)
        changed_words = [
            before
            for before, after in zip(text.split(), texts[doc_id].split())
            if before != after
        ]
        assert all(re.search(r"\d", word) for word in changed_words)
