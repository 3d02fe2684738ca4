"""PII formats, defined as Java regular expressions without capturing groups."""

from dataclasses import dataclass

from linewatch.llm import pii_kinds as kinds

# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Calling codes by national phone number length, for countries with fixed-length numbers.
PHONE_LENGTHS = {
    8: "45 47 65",
    9: "27 31 33 34 41 48 61 351 420",
    10: "1 7 30 44 52 90 91",
}

EMAIL_LOCAL_CHAR = r"[\p{L}\w.%+-]"
EMAIL_DOMAIN = r"@(?:[\p{L}\d-]{1,63}\.){1,8}(?:[A-Za-z]{2,24}|\p{L}{2,24})"
EMAIL_PATTERN = rf"(?<!{EMAIL_LOCAL_CHAR}){EMAIL_LOCAL_CHAR}{{1,64}}+{EMAIL_DOMAIN}"
# A number must not be part of a longer word, dotted number or e-mail address. A date may be followed by "T" and a time.
NUMBER_START = r"(?=[\d(+A-Z])(?<!\w|\d\.)"
NUMBER_END = rf"(?:(?=T\d\d:)|(?!\w|\.\d|{EMAIL_LOCAL_CHAR}{{0,63}}+{EMAIL_DOMAIN}))"
# Large enough to hold a number plus the typical `NUMBER_END` lookahead.
NUMBER_WINDOW_CHARS = 128


@dataclass(frozen=True)
class PiiFormat:
    """A regex for one `kind` of PII. A `tentative` match is discarded if a non-tentative match starts inside it."""

    kind: kinds.PiiKind
    pattern: str
    tentative: bool = False


def _number_format(
    kind: kinds.PiiKind, *patterns: str, tentative: bool = False
) -> PiiFormat:
    return PiiFormat(kind, f"(?:{'|'.join(patterns)}){NUMBER_END}", tentative)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _grouped_card_pattern(first_group: str, separator: str) -> str:
    return rf"{first_group}(?:(?:{separator}\d{{4}}){{3}}|{separator}\d{{6}}{separator}\d{{4,5}})"


_YEAR = r"(?:19|20)\d\d"
_OCTET = r"(?:0|[1-9]\d{0,2})"
_ISSUER = r"(?:2[2-7]|[3-6]\d)\d\d"
_NEXT_DIGIT = r"(?:[ ().-]{0,2}\d)"
_FIXED_FORMATS = (
    _number_format(
        kinds.IBAN,
        *(
            rf"{_any_of(countries)}\d\d(?: ?[A-Z\d]){{{length - 4}}}"
            for length, countries in IBAN_LENGTHS.items()
        ),
        r"[A-Z]{2}\d\d[A-Z\d]{11,30}",
    ),
    _number_format(
        kinds.CARD,
        r"4\d{12}",
        r"\d{14,19}",
        *(_grouped_card_pattern(_ISSUER, separator) for separator in " -"),
    ),
    _number_format(
        kinds.SOCIAL_SECURITY, r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    ),
    _number_format(kinds.IPV4, rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
    _number_format(
        kinds.DATE,
        *(
            rf"{_YEAR}(?:[{separator}]\d\d?){{2}}|(?:\d\d?[{separator}]){{2}}{_YEAR}"
            for separator in "-/."
        ),
    ),
    _number_format(
        kinds.PHONE, r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
    ),
)
_NO_FIXED_FORMAT_AHEAD = f"(?! (?:{'|'.join(fmt.pattern for fmt in _FIXED_FORMATS)}))"
# In priority order: at any given position, the first format with a valid match is used.
NUMBER_FORMATS = (
    *_FIXED_FORMATS,
    _number_format(
        kinds.PHONE,
        *(
            rf"\+{_any_of(codes)}{_NEXT_DIGIT}{{{length}}}"
            for length, codes in PHONE_LENGTHS.items()
        ),
        rf"\+[2-689]{_NEXT_DIGIT}{{7}}(?:{_NO_FIXED_FORMAT_AHEAD}{_NEXT_DIGIT}){{0,7}}",
    ),
    _number_format(
        kinds.CARD,
        _grouped_card_pattern(rf"(?!0|{_YEAR})\d{{4}}", "[ -]"),
        tentative=True,
    ),
)
EMAIL_FORMAT = PiiFormat(kinds.EMAIL, EMAIL_PATTERN)
