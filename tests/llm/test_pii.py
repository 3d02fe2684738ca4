"""Tests for PII pseudonymisation. All personal data and secrets are synthetic."""

import hashlib
import re
import string
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest
import xxhash
from pyspark.sql.functions import expr, lit

from linewatch.llm import jobs
from linewatch.llm.feistel import permute
from linewatch.llm.pii import pseudonymise
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    get_executed_plan,
    with_conflicting_columns,
)

VALID_PII = {
    "Ana.Lima+7@mail.example.org": "email",
    "ana.lima+7@mail.example.org": "email",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "social_security",
    "192.0.2.33": "ipv4",
    "1999-12-31": "date",
    "31.12.1999": "date",
    "12/31/1999": "date",
    "31/12/1999": "date",
    "4111 1111 1111 1111": "card",
    "4242 4242 4242 4242": "card",
    "1111 1111 1111 1117": "card",
    "BE68 5390 0754 7034": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "+1 212 555 0142": "phone",
    "(212) 555 0142": "phone",
    "3/7/1985": "date",
    "1985/03/07": "date",
    "1985-03-07": "date",
}
# Surround each value with years and other numbers, some of which form a valid checksum with it, and pair it with every value.
PII_WITH_ADJACENT_NUMBERS = [
    (str(number), value, str(number))
    for value in VALID_PII
    for number in (1234, *range(2020, 2030))
]
PII_WITH_ADJACENT_NUMBERS += [
    (first, second) for first in VALID_PII for second in VALID_PII
]
# German phone numbers vary in length, so only a value in a different format can delimit one.
VALID_PII["+49 30 901820"] = "phone"
PII_WITH_ADJACENT_NUMBERS += [
    ("+49 30 901820", value)
    for value in ("1985-03-07", "192.0.2.33", "4111 1111 1111 1111")
]
NON_ASCII_EMAILS = [
    "иван.петров@example.org",
    "Иван.Петров@example.org",
    "zoë.İß@bücher.example",
    "用户@example.org",
]
INVALID_PII = [
    *(
        "4111111111111112",
        "DE88370400440532013000",
        "666-05-1120",
        "192.0.2.256",
        "192.0.2.01",
        "1.2.3.4.5",
    ),
    *(
        "2023-02-29",
        "13/13/2020",
        "1899-01-01",
        "a@b",
        "x4111111111111111",
        "version 4.0, page 12",
        "",
    ),
    *("000-000-0000", "0000 0000 0000 0000", "+1 212 555"),
]
DAYS = [f"{date(2024, 1, 1) + timedelta(days):%d/%m/%Y}" for days in range(366)]
LONG_TEXT = "no data here " * 30_000 + "192.0.2.33, 4111111111111111 4111111111111111."


@pytest.fixture(scope="module")
def rewritten(spark) -> dict:
    rows = [
        (text, text)
        for text in [
            *VALID_PII,
            *INVALID_PII,
            *DAYS,
            *NON_ASCII_EMAILS,
            *map(" ".join, PII_WITH_ADJACENT_NUMBERS),
            LONG_TEXT,
            None,
        ]
    ]
    result_df = pseudonymise(
        spark.createDataFrame(rows, "given string, text string").coalesce(2),
        "made-up secret",
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result_df))
    return {row.given: row for row in result_df.collect()}


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall(r"\d", text)]


@pytest.mark.parametrize("value", VALID_PII)
def test_pseudonym_changes_value_and_preserves_format(rewritten, value):
    row = rewritten[value]
    assert row.text != value
    assert (shape(row.text), row.n_pseudonyms, row.pii_kinds) == (
        shape(value),
        1,
        [VALID_PII[value]],
    )


def test_pseudonyms_pass_checksum_and_format_validation(rewritten):
    for value, kind in VALID_PII.items():
        pseudonym = rewritten[value].text
        if kind == "card":
            assert (
                sum(
                    sum(divmod(digit << n % 2, 10))
                    for n, digit in enumerate(reversed(extract_digits(pseudonym)))
                )
                % 10
                == 0
            )
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(symbol, 36))
                        for symbol in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    ip_address(rewritten["192.0.2.33"].text)
    assert re.fullmatch(r"([2-9]\d\d\.){2}\d{4}", rewritten["212.555.0142"].text)


def test_pseudonyms_are_consistent_across_formats(rewritten):
    pseudonyms = {value: rewritten[value].text for value in VALID_PII}
    assert (
        pseudonyms["Ana.Lima+7@mail.example.org"].lower()
        == pseudonyms["ana.lima+7@mail.example.org"]
    )
    assert extract_digits(pseudonyms["4111111111111111"]) == extract_digits(
        pseudonyms["4111-1111-1111-1111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0142"]) == [
        1,
        *extract_digits(pseudonyms["212.555.0142"]),
    ]
    day = date.fromisoformat(pseudonyms["1999-12-31"])
    assert (pseudonyms["31.12.1999"], pseudonyms["12/31/1999"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert rewritten[LONG_TEXT].text == re.sub(
        r"\d[\d.]+\d", lambda match: pseudonyms[match[0]], LONG_TEXT
    )


def test_pseudonym_is_independent_of_adjacent_values(rewritten):
    def pseudonymise_separately(parts: tuple) -> str:
        return " ".join(
            rewritten[part].text if part in VALID_PII else part for part in parts
        )

    assert not [
        parts
        for parts in PII_WITH_ADJACENT_NUMBERS
        if rewritten[" ".join(parts)].text != pseudonymise_separately(parts)
    ]
    day = date.fromisoformat(rewritten["1985-03-07"].text)
    assert rewritten["3/7/1985"].text == f"{day.month}/{day.day}/{day.year}"


def test_non_ascii_letters_are_replaced_within_same_script(rewritten):
    lowercase, capitalised, latin, chinese = (
        rewritten[address].text for address in NON_ASCII_EMAILS
    )
    assert (
        re.fullmatch(r"[\u0430-\u047f]{4}\.[\u0430-\u047f]{6}@[a-z]{7}\.org", lowercase)
        and "иван" not in lowercase
    )
    assert capitalised.lower() == lowercase and capitalised.split("@")[0].istitle()
    assert len(latin) == len(NON_ASCII_EMAILS[2]) and re.fullmatch(
        r"[\u4e00-\u9fff]{2}(?<!用户)@.*", chinese
    )


def reference_feistel(symbols: list[int], radices: list[int], kind: str) -> list[int]:
    key = hashlib.sha256(jobs.get_pseudonym_secret().encode()).hexdigest()
    for round_number in range(1, 11):
        fields = [
            key,
            kind,
            round_number,
            *radices,
            *symbols[1 - round_number % 2 :: 2],
        ]
        seed = xxhash.xxh64_intdigest(
            hashlib.sha256("|".join(map(str, fields)).encode()).hexdigest().encode(), 42
        )
        for position in range(round_number % 2, len(symbols), 2):
            shift = int.from_bytes(
                xxhash.xxh64_digest(position.to_bytes(4, "little"), seed), signed=True
            )
            symbols[position] = (symbols[position] + shift) % radices[position]
    return symbols


def pseudonym_in_python(match: re.Match) -> str:
    def permute_values(values, alphabets: list) -> list:
        symbols = [alphabet.index(item) for item, alphabet in zip(values, alphabets)]
        permuted = reference_feistel(
            symbols, list(map(len, alphabets)), match.lastgroup
        )
        return [alphabet[symbol] for symbol, alphabet in zip(permuted, alphabets)]

    def append_luhn_digit(payload: list[int]) -> list[int]:
        return [
            *payload,
            -sum(
                sum(divmod(digit << 1 - n % 2, 10))
                for n, digit in enumerate(payload[::-1])
            )
            % 10,
        ]

    value, digits = match[0], extract_digits(match[0])
    if match.lastgroup == "ipv4":
        octets = value.split(".")
        octet_ranges = [
            [range(10), range(10, 100), range(100, 256)][len(octet) - 1]
            for octet in octets
        ]
        return ".".join(map(str, permute_values(map(int, octets), octet_ranges)))
    if match.lastgroup == "card":
        is_valid = append_luhn_digit(digits[:-1]) == digits
        replacements = (
            append_luhn_digit(
                [digits[0], *permute_values(digits[1:-1], [range(10)] * 14)]
            )
            if is_valid
            else digits
        )
    elif match.lastgroup == "phone":
        leading_digit_ranges = [
            range(2) if digit < 2 else range(2, 10) for digit in digits[1:]
        ]
        replacements = [
            1,
            *permute_values(
                digits[1:],
                [
                    leading_digit_ranges[n] if n in (0, 3) else range(10)
                    for n in range(10)
                ],
            ),
        ]
    else:
        chars = [char for char in value.rpartition(".")[0] if char.isalnum()]
        alphabets = (
            string.digits,
            string.ascii_lowercase,
            "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
            "ªµºß",
        )
        lowercase_chars = [char.lower() for char in chars]
        replacements = permute_values(
            lowercase_chars,
            [
                next(alphabet for alphabet in alphabets if char in alphabet)
                for char in lowercase_chars
            ],
        )
        replacements = [
            replacement.upper() if original.isupper() else replacement
            for original, replacement in zip(chars, replacements)
        ]
    return re.sub(
        r"[^\W_]",
        lambda char_match: str(replacements.pop(0)) if replacements else char_match[0],
        value,
    )


def test_job_matches_python_reference(spark, sample_source):
    pii_pattern = re.compile(
        r"(?<![\w.%+-])(?P<email>[\w.%+-]+@[\w.-]+\.[A-Za-z]+)|\b(?P<card>\d{16})\b"
        r"|(?P<phone>\+1 \(\d{3}\) \d{3}-\d{4})|\b(?P<ipv4>\d+(?:\.\d+){3})"
    )
    docs = collect_sorted_rows(
        jobs.read_table(spark, sample_source, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, pii_pattern.sub(pseudonym_in_python, text)) for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(jobs.pii_pseudonyms(spark, sample_source), "doc_id", "text")
        == expected
        != docs
    )


@pytest.mark.parametrize("text", [*INVALID_PII, None])
def test_text_without_valid_pii_is_unchanged(rewritten, text):
    assert tuple(rewritten[text]) == (text, text, 0, [])


def test_day_first_dates_stay_unambiguous_and_distinct(rewritten):
    assert len({rewritten[day].text for day in DAYS}) == len(DAYS)
    assert all(
        datetime.strptime(rewritten[day].text, "%d/%m/%Y").day > 12
        for day in DAYS
        if day > "13"
    )


def test_feistel_network_is_key_dependent_permutation(spark):
    symbols = expr("array(id % 7, id div 7 % 10, id div 70)")
    radices = lit([7, 10, 3])
    rows = (
        spark.range(210)
        .select(symbols, *(permute(symbols, radices, lit(key)) for key in "ab"))
        .collect()
    )
    inputs, permuted_a, permuted_b = zip(*rows)
    assert sorted(inputs) == sorted(permuted_a) == sorted(permuted_b)
    assert sum(a == b or b == c for a, b, c in rows) < 10


def test_handles_duplicate_rows_extra_columns_and_empty_input(table):
    docs_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, [(None, "at 192.0.2.33")] * 2), "n_pseudonyms"
    )
    first, second = collect_sorted_rows(
        pseudonymise(docs_df, "another"), "text", "n_pseudonyms", "_work0", "`odd.name`"
    )
    assert first == second and first[1:] == (1, "own", "own")
    assert pseudonymise(table(DOCUMENT_SCHEMA, []), "another").collect() == []
    with pytest.raises(ValueError):
        pseudonymise(docs_df, "")
