"""Validation for each kind of PII, and encoding of its values to and from mixed-radix symbols."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    concat,
    conv,
    expr,
    floor,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    month,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from linewatch.llm.expressions import let

DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
ALPHANUMERIC = r"[\p{L}0-9]"
FIRST_YEAR = 1900
NUM_YEARS = 200
NUM_LEAP_YEARS = 49


@dataclass(frozen=True)
class PiiKind:
    """The validator, encoder and decoder for one kind of PII.

    `parts(value)` encodes a value as a struct of `symbols` and their `radices`. Any symbols below those radices
    represent a valid value.

    `spelled(value, symbols)` decodes symbols into the new value's letters and digits, in lower case and without
    separators.
    """

    name: str
    is_valid: Callable[[Column], Column]
    parts: Callable[[Column], Column]
    spelled: Callable[[Column, Column], Column]


def substitute_alphanumerics(value: Column, replacements: Column) -> Column:
    """Replace the letters and digits of `value` with `replacements`, preserving separators and letter case."""

    def substitute_segment(segment: Column, place: Column) -> Column:
        replacement = substring(replacements, place + 1, 1)
        separators = regexp_replace(segment, ALPHANUMERIC, "")
        return concat(
            separators,
            when(_is_uppercase(right(segment, lit(1))), upper(replacement)).otherwise(
                replacement
            ),
        )

    return array_join(
        transform(split(value, f"(?<={ALPHANUMERIC})"), substitute_segment), ""
    )


def _parts_struct(symbols: Column, radices: Column) -> Column:
    return struct(
        symbols.cast("array<long>").alias("symbols"),
        radices.cast("array<long>").alias("radices"),
    )


def _is_lowercase(letter: Column) -> Column:
    return (upper(letter) != letter) & (lower(upper(letter)) == letter)


def _is_uppercase(letter: Column) -> Column:
    return (lower(letter) != letter) & (upper(lower(letter)) == letter)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _replacement_alphabet(character: Column, place: Column) -> Column:
    """Return the possible replacements for a digit or lower-case letter.

    For a non-ASCII letter, these are the letters of the same case in its block of 128 code points.
    """
    block_start = F.ascii(character).bitwiseAND(-128)
    block_hex = array_join(
        transform(
            sequence(block_start, block_start + 127),
            lambda code: lpad(F.hex(code), 8, "0"),
        ),
        "",
    )
    block_letters = regexp_extract_all(
        F.decode(unhex(block_hex), "UTF-32"), lit(r"\p{L}"), 0
    )
    same_case_letters = F.filter(
        block_letters,
        lambda letter: ~_is_uppercase(letter)
        & (_is_lowercase(letter) == _is_lowercase(character)),
    )
    return (
        when(character <= "9", DIGITS)
        .when(character <= "z", LETTERS)
        .otherwise(array_join(same_case_letters, ""))
    )


def _characterwise_kind(
    name: str,
    is_valid: Callable[[Column], Column],
    extract_payload: Callable[[Column], Column],
    build_value: Callable[[Column, Column], Column],
    get_alphabet: Callable[[Column, Column], Column] = _replacement_alphabet,
) -> PiiKind:
    """Build a `PiiKind` that encodes each payload character as an index into its alphabet.

    `extract_payload` selects the replaceable part of a value, and `build_value` adds the fixed or derived parts back.
    """

    def extract_chars(value: Column) -> Column:
        chars = regexp_extract_all(extract_payload(value), lit(ALPHANUMERIC), 0)
        return transform(
            chars, lambda char: when(_is_uppercase(char), lower(char)).otherwise(char)
        )

    def encode(chars: Column) -> Column:
        def build_parts(alphabets: Column) -> Column:
            symbols = zip_with(
                chars, alphabets, lambda char, alphabet: position(char, alphabet) - 1
            )
            return _parts_struct(
                symbols, transform(alphabets, lambda alphabet: length(alphabet))
            )

        return let(transform(chars, get_alphabet), build_parts)

    def decode(value: Column, symbols: Column) -> Column:
        alphabets = transform(extract_chars(value), get_alphabet)
        new_chars = zip_with(
            alphabets,
            symbols,
            lambda alphabet, symbol: substring(alphabet, symbol.cast("int") + 1, 1),
        )
        return let(
            array_join(new_chars, ""), lambda payload: build_value(value, payload)
        )

    return PiiKind(
        name, is_valid, lambda value: let(extract_chars(value), encode), decode
    )


def _with_luhn_digit(payload: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, translate(digit, DIGITS, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(payload), ""), luhn_term),
        lit(0),
        lambda acc, term: acc + term,
    )
    return concat(payload, pmod(-total, 10).cast("string"))


def _card_account(value: Column) -> Column:
    return regexp_replace(value, r"\A.|\D|.\z", "")


def _build_card_number(value: Column, account: Column) -> Column:
    """Build a Luhn-valid card number from `account`, preserving the first digit, which identifies the card network."""
    return _with_luhn_digit(concat(left(value, lit(1)), account))


def _iban_account(value: Column) -> Column:
    return regexp_replace(value, r"\A.{4}| ", "")


def _build_iban(value: Column, account: Column) -> Column:
    """Build an IBAN from `account`, preserving the country code and recomputing the check digits."""

    def update_mod97(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    country = left(value, lit(2))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _calling_code(value: Column) -> Column:
    """Extract up to two digits of the country calling code, which the pseudonym preserves."""
    return regexp_extract(value, r"\A\+([17]|\d\d)", 1)


def _dialling_alphabet(digit: Column, place: Column) -> Column:
    """Return the possible replacements for a phone digit. A leading 2-9 in an area code or exchange stays in 2-9."""
    return (
        when(~place.isin(0, 3), DIGITS)
        .when(digit < "2", DIGITS[:2])
        .otherwise(DIGITS[2:])
    )


def _split_numbers(value: Column) -> Column:
    return split(value, r"\D").cast("array<int>")


def _pad_to_original_widths(value: Column, numbers: Column) -> Column:
    padded = zip_with(
        numbers,
        split(value, r"\D"),
        lambda new, old: lpad(new.cast("string"), length(old), "0"),
    )
    return array_join(padded, "")


def _social_security_parts(value: Column) -> Column:
    """Encode an SSN as its area (1-899, excluding 666), group (1-99) and serial number (1-9999)."""
    area, group, serial = (_split_numbers(value)[index] for index in range(3))
    return _parts_struct(
        array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        lit([898, 99, 9999]),
    )


def _build_social_security(value: Column, new: Column) -> Column:
    return _pad_to_original_widths(
        value, array(new[0] + 1 + (new[0] >= 665).cast("int"), new[1] + 1, new[2] + 1)
    )


def _by_octet_width(
    value: Column, if_one_digit: int, if_two_digits: int, if_three_digits: int
) -> Column:
    return transform(
        _split_numbers(value),
        lambda octet: when(octet < 10, if_one_digit)
        .when(octet < 100, if_two_digits)
        .otherwise(if_three_digits),
    )


def _ipv4_parts(value: Column) -> Column:
    """Encode an IPv4 address so that each octet keeps its number of digits."""
    symbols = zip_with(
        _split_numbers(value),
        _by_octet_width(value, 0, 10, 100),
        lambda octet, minimum: octet - minimum,
    )
    return _parts_struct(symbols, _by_octet_width(value, 10, 90, 156))


def _build_ipv4(value: Column, new: Column) -> Column:
    return _pad_to_original_widths(
        value,
        zip_with(
            new,
            _by_octet_width(value, 0, 10, 100),
            lambda symbol, minimum: symbol + minimum,
        ),
    )


def _date_layout(value: Column) -> Column:
    """Return the field positions of the year, month and day.

    Unless the year comes first, a date is day-first if it is dot-separated or its first number exceeds 12.
    """
    is_day_first = value.contains(".") | (_split_numbers(value)[0] > 12)
    positions = (
        when(value.rlike(r"\A\d{4}"), "012").when(is_day_first, "210").otherwise("201")
    )
    return split(positions, "").cast("array<int>")


def _parse_date(value: Column) -> Column:
    fields = transform(_date_layout(value), lambda place: split(value, r"\D")[place])
    return array_join(fields, "-").try_cast("date")


def _same_format_days(day: Column) -> Column:
    """Return the days of the year, as 100 * month + day, with the same digit counts and day/month ambiguity as `day`."""

    def format_signature(date: Column) -> Column:
        return struct(
            month(date) > 9,
            F.day(date) > 9,
            F.day(date) > 12,
            _month_and_day(date) == 229,
        )

    leap_year_days = expr("sequence(date '2000-01-01', date '2000-12-31')")
    return transform(
        F.filter(
            leap_year_days,
            lambda other: format_signature(other) == format_signature(day),
        ),
        _month_and_day,
    )


def _month_and_day(day: Column) -> Column:
    return 100 * month(day) + F.day(day)


def _date_parts(value: Column) -> Column:
    def encode(day: Column, allowed_days: Column) -> Column:
        is_leap_day = _month_and_day(day) == 229
        year_offset = F.year(day) - FIRST_YEAR
        day_index = array_position(allowed_days, _month_and_day(day)) - 1
        symbols = array(
            when(is_leap_day, floor(year_offset / 4) - 1).otherwise(year_offset),
            day_index,
        )
        return _parts_struct(
            symbols,
            array(
                when(is_leap_day, NUM_LEAP_YEARS).otherwise(NUM_YEARS),
                size(allowed_days),
            ),
        )

    return let(
        _parse_date(value),
        lambda day: let(
            _same_format_days(day), lambda allowed_days: encode(day, allowed_days)
        ),
    )


def _build_date(value: Column, new: Column) -> Column:
    def format_date(day: Column) -> Column:
        year = FIRST_YEAR + when(day == 229, 4 * (new[0] + 1)).otherwise(new[0])
        fields_by_position = map_from_arrays(
            _date_layout(value), array(year, floor(day / 100), day % 100)
        )
        return _pad_to_original_widths(
            value, transform(lit([0, 1, 2]), lambda place: fields_by_position[place])
        )

    return let(
        let(_parse_date(value), _same_format_days)[new[1].cast("int")], format_date
    )


def _always_valid(value: Column) -> Column:
    return lit(True)


EMAIL = _characterwise_kind(
    "email",
    _always_valid,
    lambda value: regexp_replace(value, r"[^.]+\z", ""),
    lambda value, payload: concat(payload, substring_index(value, ".", -1)),
)
IBAN = _characterwise_kind(
    "iban",
    lambda value: _build_iban(value, _iban_account(value))
    == regexp_replace(value, " ", ""),
    _iban_account,
    _build_iban,
    lambda character, place: when(character <= "9", DIGITS).otherwise(LETTERS),
)
CARD = _characterwise_kind(
    "card",
    lambda value: _build_card_number(value, _card_account(value))
    == _extract_digits(value),
    _card_account,
    _build_card_number,
    lambda digit, place: lit(DIGITS),
)
PHONE = _characterwise_kind(
    "phone",
    _always_valid,
    lambda value: substr(_extract_digits(value), length(_calling_code(value)) + 1),
    lambda value, number: concat(_calling_code(value), number),
    _dialling_alphabet,
)
SOCIAL_SECURITY = PiiKind(
    "social_security", _always_valid, _social_security_parts, _build_social_security
)
IPV4 = PiiKind(
    "ipv4",
    lambda value: array_max(_split_numbers(value)) <= 255,
    _ipv4_parts,
    _build_ipv4,
)
DATE = PiiKind(
    "date", lambda value: _parse_date(value).isNotNull(), _date_parts, _build_date
)
