"""Pseudonymisation is format-preserving, consistent and reversible. All PII here is synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from shoptide.llm import queries
from shoptide.llm.pseudonyms import feistel, pseudonymise, depseudonymise
from tests.llm.corpus import prose, stored
from tests.support import get_executed_plan

# Dummy values for testing only.
SECRET = "not a real secret"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "9000000000000001": "card",
    "FR14 2004 1010 0505 0001 3M02 606": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.55": "ip",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "02/29/2000": "date",
    "February 29, 2000": "date",
    "Jo.doe+7@mail.example.com": "email",
    f'token = "{"0f" * 20}"': "token",
}
NON_PII_TEXT = (
    "4111111111111112 DE88370400440532013000 666-45-6789 256.1.1.1 1.2.3.4.5 2001-02-29 version 4.0"
    f" 3.4111111111111111 x4111111111111111 in 1999 cost 1,200.50 commit {'0f' * 20} a@b"
)


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def rewritten(documents):
    texts = [*PII_SAMPLES, NON_PII_TEXT, f"É ({', '.join(PII_SAMPLES)})."]
    result = (
        pseudonymise(documents(enumerate(texts)), SECRET).orderBy("doc_id").collect()
    )
    return dict(zip(texts, result, strict=True))


def test_replaces_every_value_and_preserves_format(rewritten):
    def get_format_pattern(text: str) -> str:
        return re.sub("[A-Z]", "A", re.sub("[a-z0-9]", "a", text))

    for value, pii_type in PII_SAMPLES.items():
        row = rewritten[value]
        assert (row.kinds, row.n_replaced) == ([pii_type], 1) and row.text != value
        assert get_format_pattern(row.text) == get_format_pattern(
            value
        ) or value.startswith("February")


def test_pseudonyms_are_valid_values(rewritten):
    for value, pii_type in PII_SAMPLES.items():
        text = rewritten[value].text.replace(" ", "")
        if pii_type == "card":
            assert passes_luhn(text) and text[0] == value[0]
        elif pii_type == "iban":
            assert int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1
        elif pii_type == "ip":
            assert str(IPv4Address(text)) == text


def test_pseudonyms_are_consistent_across_formats_and_documents(rewritten):
    masked = {value: rewritten[value].text for value in PII_SAMPLES}
    assert masked["4111 1111 1111 1111"].replace(" ", "") == masked["4111111111111111"]
    assert re.sub(r"\D", "", masked["+1 (202) 555-0143"]) == "1" + masked[
        "202.555.0143"
    ].replace(".", "")
    day = datetime.fromisoformat(masked["2000-02-29"])
    assert (masked["29.02.2000"], masked["02/29/2000"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert datetime.strptime(masked["February 29, 2000"], "%B %d, %Y") == day
    assert list(rewritten.values())[-1].text == f"É ({', '.join(masked.values())})."


def test_token_pseudonyms_are_consistent_and_preserve_case(documents):
    lower = f'token = "{"0f" * 20}"'
    masked = pseudonymise(documents([(1, lower), (2, lower.upper())]), SECRET).collect()
    assert lower != masked[0].text and masked[0].text.upper() == masked[1].text
    restored = depseudonymise(documents([row[:2] for row in masked]), SECRET).collect()
    assert [row.text for row in restored] == [lower, lower.upper()]


def test_short_date_formats_map_to_same_date(documents, rewritten):
    formats = {
        "29/2/2000": "%d/%m/%Y",
        "29.2.2000": "%d.%m.%Y",
        "29-02-2000": "%d-%m-%Y",
    }
    formats |= {"29 Feb 2000": "%d %b %Y", "Feb 29, 2000": "%b %d, %Y"}
    texts = [
        row.text
        for row in pseudonymise(documents(enumerate(formats)), SECRET).collect()
    ]
    dates = set(map(datetime.strptime, texts, formats.values()))
    assert dates == {datetime.fromisoformat(rewritten["2000-02-29"].text)}


def test_values_that_fail_validation_are_unchanged(rewritten):
    assert (rewritten[NON_PII_TEXT].text, rewritten[NON_PII_TEXT].n_replaced) == (
        NON_PII_TEXT,
        0,
    )


def test_depseudonymise_requires_correct_secret(documents, rewritten):
    masked_df = documents([row[:2] for row in rewritten.values()])
    assert [
        row.text for row in sorted(depseudonymise(masked_df, SECRET).collect())
    ] == list(rewritten)
    assert {
        row.text for row in depseudonymise(masked_df, "another").collect()
    } & rewritten.keys() == {NON_PII_TEXT}


def test_feistel_network_permutes_mixed_radix_domain(table):
    domain = [list(symbols) for symbols in product(range(3), range(10), range(7))]
    permuted_col = feistel("key", 1, col("symbols"), lit([3, 10, 7]))
    outputs = [
        row[0]
        for row in table(zip(domain), "symbols array<long>")
        .select(permuted_col)
        .collect()
    ]
    assert sorted(outputs) == domain and sum(map(list.__eq__, outputs, domain)) < 10


def test_distinct_dates_do_not_collide(documents):
    dates = [date(1900, 1, 1) + timedelta(n) for n in [*range(0, 73049, 97), 73048]]
    (row,) = pseudonymise(documents([(1, " ".join(map(str, dates)))]), SECRET).collect()
    masked_dates = set(map(date.fromisoformat, row.text.split()))
    assert len(masked_dates) == len(dates) and all(
        1900 <= day.year <= 2099 for day in masked_dates
    )


def test_handles_edge_case_rows(documents, rewritten):
    card = "4111111111111111"
    long_text = f"{prose(50_000, 1)} {'7' * 50_000} {'a.' * 50_000} "
    docs = [(1, None), (2, ""), (None, card), (None, card), (3, long_text + card)]
    result_df = pseudonymise(documents(docs, clashing=True), SECRET)
    masked_card = rewritten[card].text
    expected = [
        (None, 0),
        ("", 0),
        (masked_card, 1),
        (masked_card, 1),
        (long_text + masked_card, 1),
    ]
    assert [(row.text, row.n_replaced) for row in result_df.collect()] == expected
    assert pseudonymise(documents([]), SECRET).collect() == []


def test_replaces_all_pii_in_sample_corpus(spark, sample_data):
    pii_pattern = (
        r"\b\d{16}\b|\S+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-fA-F]{40}"
    )
    texts = dict(stored(sample_data, "documents", "doc_id", "text"))
    result_df = queries.pseudonymised_texts(spark, sample_data)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    for row in result_df.collect():
        matches = re.findall(pii_pattern, texts[row.doc_id])
        pii_values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert not any(value in row.text for value in pii_values)
        assert pii_values or row.text == texts[row.doc_id]
