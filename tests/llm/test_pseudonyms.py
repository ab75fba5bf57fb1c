"""Tests for PII pseudonymisation. All numbers, dates and addresses in this file are synthetic."""

import hashlib
import ipaddress
import itertools
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from sigsieve.config import ConfigError
from sigsieve.llm import feistel, jobs
from sigsieve.llm.pseudonyms import pseudonymise
from sigsieve.sources.tables import create_literal_table
from tests.helpers import plan_of, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
    with_conflicting_columns,
)


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(value):
    return (
        int(
            "".join(
                str(int(symbol, 36))
                for symbol in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def is_date(value):
    date_format = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}[
        re.search(r"\D", value)[0]
    ]
    return 1900 <= datetime.strptime(value, date_format).year <= 2099


VALID_IDENTIFIERS = {
    "card": (
        passes_luhn,
        [
            "4111111111111111",
            "4111 1111 1111 1111",
            "3782-822463-10005",
            "4222222222222",
        ],
    ),
    "iban": (is_iban, ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]),
    "ssn": (
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").match,
        ["123-45-6789", "667-01-0001"],
    ),
    "phone": (
        bool,
        [
            "+1 (017) 555-7713",
            "(212) 555-0100",
            "212-555-0100",
            "+44 20 7946 0958",
            "+4930901820",
        ],
    ),
    "ipv4": (ipaddress.IPv4Address, ["192.0.2.17", "255.255.0.99"]),
    "date": (is_date, ["2024-02-29", "01.01.1900", "12/31/2099"]),
    "email": (
        lambda value: value.endswith("@mail7.example.com"),
        ["Jane.Doe42@mail7.example.com"],
    ),
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-45-6789",
    "123-00-6789",
    "256.1.1.1",
    "1.2.3.4.5",
    "01.2.3.4",
    "2023-02-29",
    "1899-12-31",
    "99/99/9999",
    "3.4111111111111111",
    "a4111111111111111f",
    "version 4.0, 1999 and 12345",
]


def pseudonymise_texts(spark, texts, key="test key", **options):
    return [
        row[1:]
        for row in sorted(
            pseudonymise(documents(spark, enumerate(texts)), key, **options).collect()
        )
    ]


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def test_feistel_network_is_an_invertible_permutation(spark):
    domain = [
        list(symbols) for symbols in itertools.product(range(3), range(10), range(7))
    ]
    df = create_literal_table(
        spark, [(symbols,) for symbols in domain], "symbols array<bigint>"
    )
    cipher_args = lit([3, 10, 7]), "test key", lit("tweak")
    df = df.withColumn("image", feistel.permute(col("symbols"), *cipher_args))
    rows = df.withColumn(
        "back", feistel.permute(col("image"), *cipher_args, inverse=True)
    ).collect()
    assert sorted(row.image for row in rows) == domain
    assert all(row.back == row.symbols for row in rows)
    assert sum(row.image == row.symbols for row in rows) < 8


def test_pseudonyms_are_valid_format_preserving_and_reversible(spark):
    cases = [
        (kind, value)
        for kind, (_, values) in VALID_IDENTIFIERS.items()
        for value in values
    ]
    texts = [f"See {value}." for _, value in cases]
    results = pseudonymise_texts(spark, texts)
    for (kind, value), (text, kinds) in zip(cases, results, strict=True):
        pseudonym = text.removeprefix("See ").removesuffix(".")
        assert (
            kinds == [kind] and pseudonym != value and shape(pseudonym) == shape(value)
        ), value
        assert VALID_IDENTIFIERS[kind][0](pseudonym), pseudonym
    assert [
        text
        for text, _ in pseudonymise_texts(
            spark, [text for text, _ in results], restore=True
        )
    ] == texts
    assert not {text for text, _ in results} & {
        text for text, _ in pseudonymise_texts(spark, texts, key="other key")
    }


def test_pseudonyms_are_consistent_across_formats(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "2024-03-01",
        "01.03.2024",
        "+1 212 555 0100",
        "(212) 555-0100",
    ]
    card, dashed_card, iso_date, dotted_date, intl_phone, national_phone = (
        re.sub(r"\D", "", text) for text, _ in pseudonymise_texts(spark, texts)
    )
    assert (
        card == dashed_card
        and iso_date == dotted_date[4:] + dotted_date[2:4] + dotted_date[:2]
        and intl_phone == f"1{national_phone}"
    )


def test_distinct_dates_get_distinct_pseudonyms(spark):
    dates = [str(date(2000, 1, 1) + timedelta(offset)) for offset in range(1_500)]
    ((text, kinds),) = pseudonymise_texts(spark, [" ".join(dates)])
    assert len(set(text.split())) == len(kinds) == len(dates) and all(
        map(is_date, text.split())
    )


def test_adjacent_identifiers_are_detected_separately(spark):
    ((_, kinds),) = pseudonymise_texts(
        spark,
        [
            "+1 (017) 555-7713 97.51.17.173 4111111111111111 4222222222222 2020-01-01T10:00"
        ],
    )
    assert kinds == ["phone", "ipv4", "card", "card", "date"]


def test_surrounding_text_does_not_affect_detection_or_pseudonym(spark):
    phone = "+44 20 7946 0958"
    iban = "MT84 MALT 0110 0001 2345 MTLC AST0 01S"
    cases = [
        ("in 2024 {}", "4111 1111 1111 1111"),
        ("{} 100 EUR", "BE68 5390 0754 7034"),
        ("{} {}", iban, iban),
        ("{} now, {} 24 hours", phone, phone),
        ("{} {}", phone, "123-45-6789"),
        ("{} {}", "+46 8 123 456", "123-45-6789"),
        ("😀{}, {}", "Иван@example.com", "王芳.josé@example.com"),
    ]
    values = sorted({value for _, *identifiers in cases for value in identifiers})
    results = [
        text
        for text, _ in pseudonymise_texts(
            spark,
            values
            + [template.format(*identifiers) for template, *identifiers in cases],
        )
    ]
    pseudonyms = dict(zip(values, results, strict=False))
    assert results[len(values) :] == [
        template.format(*map(pseudonyms.get, identifiers))
        for template, *identifiers in cases
    ]
    assert all(value != pseudonym for value, pseudonym in pseudonyms.items())
    assert (
        re.fullmatch("[А-Я][а-я]{3}@example.com", pseudonyms["Иван@example.com"])
        and "王" not in results[-1]
    )


def reference_feistel(symbols, radices, tweak):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for round_index in range(feistel.ROUNDS):
        seed = sha256(
            f"test key|{tweak}{radices}|{round_index}|{symbols[1 - round_index % 2 :: 2]}"
        )
        for i in range(round_index % 2, len(symbols), 2):
            symbols[i] = (symbols[i] + int(sha256(f"{seed}{i}")[:15], 16)) % radices[i]
    return symbols


def reference_pseudonym(value):
    """Return the expected pseudonym for a card number or IBAN, or None for any other value."""

    def permute_digits(part, tweak):
        digits = list(map(int, re.findall(r"\d", part)))
        new_digits = iter(reference_feistel(digits, [10] * len(digits), tweak))
        return re.sub(r"\d", lambda _: str(next(new_digits)), part)

    if re.fullmatch(r"\d{13,19}|\d{4}( \d{4}){3}", value) and passes_luhn(value):
        return next(
            filter(
                passes_luhn,
                (
                    f"{permute_digits(value[:-1], 'card')}{checksum}"
                    for checksum in range(10)
                ),
            )
        )
    if re.fullmatch(
        r"[A-Z]{2}\d\d( [A-Z\d]{4}){2,7}( [A-Z\d]{1,3})?", value
    ) and is_iban(value):
        return next(
            filter(
                is_iban,
                (
                    f"{value[:2]}{checksum:02}{permute_digits(value[4:], 'iban')}"
                    for checksum in range(2, 99)
                ),
            )
        )
    return None


def test_number_sequences_match_brute_force_longest_match_scan(spark):
    def replace_longest_matches(groups):
        while groups:
            candidates = (
                (end, reference_pseudonym(" ".join(groups[:end])))
                for end in range(len(groups), 0, -1)
            )
            end, text = next((pair for pair in candidates if pair[1]), (1, groups[0]))
            yield text
            groups = groups[end:]

    rng, texts = random.Random(0), []
    values = [
        "4111 1111 1111 1111",
        "5500 0000 0000 0004",
        "4222222222222",
        "BE68 5390 0754 7034",
        "EUR",
        "and",
    ]
    for _ in range(150):
        numbers = [str(rng.randrange(10 ** rng.choice([2, 4, 4, 4]))) for _ in range(6)]
        texts.append(" ".join(rng.choices(values + numbers, k=8)))
    assert [text for text, _ in pseudonymise_texts(spark, texts)] == [
        " ".join(replace_longest_matches(text.split())) for text in texts
    ]


def test_invalid_identifiers_and_edge_case_texts_are_unchanged(spark):
    texts = [*INVALID_IDENTIFIERS, *EDGE_CASE_TEXTS, "9" * 50_000, "a" * 50_000 + "@"]
    assert pseudonymise_texts(spark, texts) == [(text, []) for text in texts]


def test_handles_long_texts_duplicates_conflicting_columns_and_empty_inputs(spark):
    filler = generate_text(0, 100_000)
    docs_df = with_conflicting_columns(
        documents(spark, [(None, f"{filler} 192.0.2.17")] * 2),
        "pii_kinds",
        "kinds",
        "new",
    )
    first, second = pseudonymise(docs_df, "test key").collect()
    assert first == second and first.pii_kinds == ["ipv4"] and first.new == "clutter"
    assert first.text.startswith(filler) and "192.0.2.17" not in first.text
    assert pseudonymise_texts(spark, []) == []
    with pytest.raises(ConfigError):
        pseudonymise(docs_df, "")


def test_plan_is_native_and_has_no_shuffle(spark, tiny):
    result_df = pseudonymise(
        spark.read.parquet(f"{tiny}/documents.parquet"), "test key"
    )
    assert_native_plan(result_df)
    assert "Exchange" not in plan_of(result_df)


def test_job_replaces_all_pii_and_preserves_other_text(spark, small):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b|\(\d{3}\) \d{3}-\d{4}|[\w.]+@"
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_records(f"{small}/documents.parquet")
    }
    with pytest.raises(ConfigError, match="need a key"):
        jobs.pseudonymised_documents(spark, small)
    for row in jobs.pseudonymised_documents(spark, small, "test key").collect():
        pii_values = [
            value
            for value in pii_pattern.findall(texts[row.doc_id])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values) and not set(pii_values) & set(
            pii_pattern.findall(row.text)
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(texts.pop(row.doc_id))
    assert not texts
