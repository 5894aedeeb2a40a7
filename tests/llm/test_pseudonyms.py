"""All PII in these tests is synthetic or taken from published example numbers."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.pseudonyms import pseudonymise

PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
        "4222222222222",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "phone": [
        *["+1 (212) 555-0123", "212-555-0123", "1.212.555.0123", "+12125550123"],
        *["(112) 555-0123", "+44 20 7946 0958"],
    ],
    "ssn": ["123-45-6789", "899-99-9999", "001-01-0001", "667-10-2000"],
    "ip_address": ["192.0.2.1", "198.51.100.255"],
    "email": [
        "jane.doe+7@mail3.example.com",
        "Jane.Doe+7@MAIL3.example.com",
        "a@b.example",
    ],
    "date": [
        "1980-03-25",
        "25.03.1980",
        "03/25/1980",
        "March 25, 1980",
        "25 March 1980",
        "2000-02-29",
    ],
}
NON_PII_TEXT = (
    "4111111111111112, 0.4111111111111111, a4111111111111111, 1700000000000, DE88370400440532013000, 666-12-3456,"
    " 900-12-3456, 123-00-4567, 256.1.1.1, 1.2.3.4.5, 01.2.3.4, 2023-02-29, 31.04.2020, 1899-12-31, 13/13/2020,"
    " February 30, 2020, 112-555-0123, version 2.0, +3 4, name@host, @handle"
)


def rewrite(spark, texts, key="key", **options):
    docs = spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA)
    return [row.text for row in pseudonymise(docs, key, **options).collect()]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    samples = [
        (kind, value) for kind, values in PII_SAMPLES.items() for value in values
    ]
    docs = spark.createDataFrame(
        [(kind, f"Write ({value}).") for kind, value in samples],
        "kind string, text string",
    )
    pseudonyms_by_kind = {kind: [] for kind in PII_SAMPLES}
    for kind, text, replacements in pseudonymise(docs, "key").collect():
        assert [(kind, text)] == [
            (replacement.kind, f"Write ({replacement.pseudonym}).")
            for replacement in replacements
        ]
        pseudonyms_by_kind[kind].append(replacements[0].pseudonym)
    return pseudonyms_by_kind


def test_pseudonyms_differ_from_originals_and_preserve_format(pseudonyms):
    for kind, values in PII_SAMPLES.items():
        for value, pseudonym in zip(values, pseudonyms[kind], strict=True):
            assert pseudonym != value
            assert "March" in value or shape(pseudonym) == shape(value)


def test_pseudonyms_pass_validation_for_their_pii_type(pseudonyms):
    assert all(
        passes_luhn(pseudonym) and pseudonym[0] == original[0]
        for original, pseudonym in zip(PII_SAMPLES["card"], pseudonyms["card"])
    )
    for iban in pseudonyms["iban"]:
        assert (
            int(
                "".join(str(int(c, 36)) for c in (iban[4:] + iban[:4]).replace(" ", ""))
            )
            % 97
            == 1
        )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in pseudonyms["ssn"]
    )
    assert all(ipaddress.IPv4Address(address) for address in pseudonyms["ip_address"])


def test_pseudonyms_are_consistent_across_input_formats(pseudonyms):
    assert len({extract_digits(card) for card in pseudonyms["card"][:3]}) == 1
    assert len({extract_digits(iban) for iban in pseudonyms["iban"][:2]}) == 1
    assert len({extract_digits(phone)[-10:] for phone in pseudonyms["phone"][:4]}) == 1
    assert len({email.lower() for email in pseudonyms["email"][:2]}) == 1
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def test_adjacent_pii_in_long_text_is_replaced_consistently_and_reversible_only_with_key(
    strained, pseudonyms
):
    def build_text(values_by_kind):
        return f"{generate_text(200_000, 1)}\n{', '.join(value for values in values_by_kind.values() for value in values)}"

    (pseudonymised_text,) = rewrite(strained, [build_text(PII_SAMPLES)])
    assert pseudonymised_text == build_text(pseudonyms)
    assert rewrite(strained, [pseudonymised_text], reverse=True) == [
        build_text(PII_SAMPLES)
    ]
    (wrong_key_text,) = rewrite(
        strained, [pseudonymised_text], "another key", reverse=True
    )
    assert not any(
        value in wrong_key_text for values in PII_SAMPLES.values() for value in values
    )


def test_iban_is_detected_when_followed_by_uppercase_letters_or_digits(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "AT611904300234573201",
        "NO93 8601 1117 947",
    ]
    suffixes = ["", " BIC GKCCBEBB", " 250 EUR", " 2024", " I think"]
    actual = rewrite(
        spark,
        [
            *ibans,
            " ".join(ibans),
            *(iban + suffix for iban in ibans for suffix in suffixes),
        ],
    )
    iban_pseudonyms = actual[: len(ibans)]
    assert not set(iban_pseudonyms) & set(ibans)
    assert actual[len(ibans) :] == [
        " ".join(iban_pseudonyms),
        *(iban + suffix for iban in iban_pseudonyms for suffix in suffixes),
    ]


def test_pseudonymisation_permutes_entire_domain(spark):
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    actual = rewrite(spark, addresses, kinds=["ip_address"])
    assert sorted(actual) == addresses and sum(map(str.__eq__, actual, addresses)) < 10


def test_date_pseudonyms_are_unique_and_in_range_including_boundaries(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(days))
        for days in [*range(0, 73_049, 97), 73_048]
    ]
    actual = set(map(date.fromisoformat, rewrite(spark, dates, kinds=["date"])))
    assert (
        len(actual) == len(dates)
        and 1900 <= min(actual).year
        and max(actual).year <= 2099
    )


def test_edge_case_texts_non_pii_and_other_columns_are_unchanged(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, NON_PII_TEXT]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert collect_rows(pseudonymise(docs, "key")) == [
        (*row, []) for row in collect_rows(docs)
    ]
    assert collect_rows(pseudonymise(docs.limit(0), "key")) == []


def test_query_replaces_all_pii_without_python_udfs_and_warns_about_default_key(
    spark, medium_tables
):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    with pytest.warns(UserWarning, match=queries.PSEUDONYM_KEY_SETTING):
        result_df = queries.pseudonymised_documents(spark, medium_tables)
    plan = get_physical_plan(result_df)
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("sha2(") == 1
    originals = dict(read_table_rows(medium_tables, "documents", "doc_id", "text"))
    rows = collect_rows(result_df)
    assert len(rows) == len(originals) and any(row[2] for row in rows)
    for doc_id, text, n_replaced, _ in rows:
        values = [
            value
            for value in pii_pattern.findall(originals[doc_id])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert n_replaced == len(values) and not any(value in text for value in values)
        assert pii_pattern.split(text) == pii_pattern.split(originals[doc_id])
