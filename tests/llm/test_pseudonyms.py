"""Tests for PII pseudonymization. All numbers, dates and addresses are synthetic."""

import ipaddress
import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, col, lit

from tapeline.llm.feistel import field, permute
from tapeline.llm.pseudonyms import pseudonymize, restore
from tapeline.llm.queries import pseudonymized_documents
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    with_clashing_columns,
)

VALID_PII = {
    "Jo.Doe+7@mail.example.com": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "+1 (212) 555-0187": "phone",
    "(013) 555-0187": "phone",
    "+12125550187": "phone",
    "+44 20 7946 0958": "phone",
    "667-05-1120": "ssn",
    "192.0.2.44": "ip_address",
    "2024-02-29": "date",
    "31.12.2099": "date",
    "01/01/1900": "date",
}
INVALID_PII = [
    "4111111111111112",
    "41111111111111110000",
    "GB83 WEST 1234 5698 7654 32",
    "666-05-1120",
    "192.0.2.256",
    "1.2.3.4.5",
    "2023-02-29",
    "13/13/2020",
    "+44 1 23",
    "x4111111111111111",
    "version 2.0, 1,250 or 3.14159",
    "@handle",
]


def pseudonymize_texts(spark, texts: list[str], key: str = "key") -> list[tuple]:
    rows = collect_rows(
        pseudonymize(documents(spark, enumerate(texts)), key),
        "doc_id",
        "text",
        "pseudonyms",
    )
    return [row[1:] for row in sorted(rows, key=lambda row: row[0])]


def layout(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_feistel_network_is_invertible_permutation_of_domain(spark):
    def build_fields(values):
        return array(
            field(values[0], 0, 7), field(values[1], 10, 11), field(values[2], 1, 3)
        )

    plaintext = array(col("id") % 7, col("id") % 11 + 10, col("id") % 3 + 1)
    df = spark.range(7 * 11 * 3).select(
        plaintext.alias("plain"),
        permute(build_fields(plaintext), "k", lit("t")).alias("hidden"),
    )
    plaintext, ciphertext, decrypted = zip(
        *collect_rows(
            df.withColumn("back", permute(build_fields(df.hidden), "k", lit("t"), True))
        )
    )
    assert sorted(ciphertext) == sorted(plaintext) and decrypted == plaintext
    assert sum(before == after for before, after in zip(plaintext, ciphertext)) < 8


def test_replaces_only_valid_pii_and_preserves_format(spark):
    actual = pseudonymize_texts(
        spark, [f"see {value}." for value in [*VALID_PII, *INVALID_PII]]
    )
    for (value, kind), (text, pseudonyms) in zip(VALID_PII.items(), actual):
        assert value not in text and layout(text) == layout(f"see {value}.")
        assert pseudonyms == [{"kind": kind, "value": text[4:-1]}]
    assert actual[len(VALID_PII) :] == [(f"see {value}.", []) for value in INVALID_PII]


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    text_a = "4111111111111111, +1 (212) 555-0187, 2024-02-29T10:30, ann@example.org"
    text_b = "4111 1111 1111 1111, 212.555.0187, 29.02.2024, ANN@example.org"
    values_a, values_b = (
        [entry["value"] for entry in pseudonyms]
        for _, pseudonyms in pseudonymize_texts(spark, [text_a, text_b])
    )
    assert values_a[0] == values_b[0].replace(" ", "")
    assert re.findall(r"\d+", values_a[1]) == ["1", *values_b[1].split(".")]
    assert values_a[2].split("-") == values_b[2].split(".")[::-1]
    assert values_a[3] == values_b[3].lower()
    assert not set(values_a) & {
        entry["value"]
        for entry in pseudonymize_texts(spark, [text_a], "another key")[0][1]
    }


def test_distinct_values_get_distinct_valid_pseudonyms(spark):
    rng = random.Random(0)
    cards = [
        card for card in (str(4 * 10**15 + n) for n in range(2000)) if passes_luhn(card)
    ]
    dates = [str(date(1999, 12, 1) + timedelta(n)) for n in range(len(cards))]
    addresses = [str(ipaddress.ip_address(rng.getrandbits(32))) for _ in cards]
    actual = pseudonymize_texts(
        spark, [", ".join(values) for values in zip(cards, dates, addresses)]
    )
    new_cards, new_dates, new_addresses = zip(*[text.split(", ") for text, _ in actual])
    assert len(set(filter(passes_luhn, new_cards))) == len(cards)
    assert (
        len(set(map(date.fromisoformat, new_dates)))
        == len(set(map(ipaddress.ip_address, new_addresses)))
        == 200
    )


def test_round_trip_restores_edge_case_rows_and_all_formats(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "; ".join([*VALID_PII, *INVALID_PII])),
        (21, "7" * 100_000 + " 192.0.2.44" * 500),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    pseudonymized = pseudonymize(docs, "key")
    assert pseudonymized.columns == [*docs.columns, "pseudonyms"]
    assert_same_rows(collect_rows(restore(pseudonymized, "key")), collect_rows(docs))


def test_empty_input_returns_no_rows_and_empty_key_raises(spark):
    assert pseudonymize_texts(spark, []) == []
    with pytest.raises(ValueError):
        pseudonymize_texts(spark, [], key="")


def test_query_replaces_pii_without_python_udfs_or_shuffles(spark, larger_dir):
    result = pseudonymized_documents(spark, larger_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    output_texts = dict(collect_rows(result, "doc_id", "text"))
    pii_count = 0
    for doc_id, text in read_rows(larger_dir, "documents", "doc_id", "text"):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b", text
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        assert not [value for value in pii_values if value in output_texts[doc_id]]
        assert pii_values or output_texts[doc_id] == text
        pii_count += len(pii_values)
    assert pii_count > 50
