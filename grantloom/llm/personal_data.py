"""PII formats: patterns, validation and format-preserving rewrite functions.

Each rewrite function encodes a value as an index into all valid values of the same shape, permutes the
index with ``shift``, and decodes it using the original formatting. Invalid values raise ``ValueError``.
"""

from __future__ import annotations

import ipaddress
import math
import re
import string
import unicodedata
from calendar import monthrange
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

ShiftFn = Callable[[int, int], int]

_ENGLISH_MONTHS = "January February March April May June July August September October November December".split()
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
_GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
_ENGLISH_MONTH_ABBREVIATIONS = [name[:3] for name in _ENGLISH_MONTHS]
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_YEARS = range(1900, 2100)
_MONTH_NUMBERS = range(1, 13)
_LATE_DAYS = range(13, 32)
_OCTET_RANGES_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_ASSIGNED_PHONE_CODES = range(200, 1000)
_UNASSIGNED_PHONE_CODES = range(200)

_SYMBOL_PATTERN = re.compile(r"[^\W_]")
_SYMBOLS_PER_BLOCK = 256
_alphabet_cache: dict[str, str] = {}

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR EG UA",
    31: "MT",
}


class PiiFormat(NamedTuple):
    """A PII format. ``pattern`` matches the value itself, and ``lead`` matches its required prefix."""

    kind: str
    pattern: str
    rewrite: Callable[[str, ShiftFn], str]
    lead: str = ""


def _shift_parts(parts: Sequence, domains: Sequence[Sequence], shift: ShiftFn) -> list:
    """Shift a multi-part value as one mixed-radix integer, using each part's index in its domain as a digit."""
    encoded = 0
    for part, domain in zip(parts, domains):
        encoded = encoded * len(domain) + domain.index(part)
    encoded = shift(encoded, math.prod(map(len, domains)))
    shifted = []
    for domain in reversed(domains):
        encoded, index = divmod(encoded, len(domain))
        shifted.append(domain[index])
    return shifted[::-1]


def _shift_symbols(symbols: str, shift: ShiftFn) -> str:
    """Map digits to digits and letters to letters of the same script, in blocks to keep the runtime linear."""
    blocks = (
        symbols[start : start + _SYMBOLS_PER_BLOCK]
        for start in range(0, len(symbols), _SYMBOLS_PER_BLOCK)
    )
    return "".join(
        "".join(_shift_parts(block, list(map(_get_alphabet, block)), shift))
        for block in blocks
    )


def _get_alphabet(symbol: str) -> str:
    """Return the valid substitutes for a symbol: nearby code points with the same script and Unicode category."""

    def classify(char: str) -> tuple:
        return (
            unicodedata.name(char, "").partition(" ")[0],
            unicodedata.category(char),
            _has_reversible_case(char),
        )

    if symbol not in _alphabet_cache:
        symbol_class = classify(symbol)
        # Caseless scripts, such as Han and Hangul, span many more code points.
        page_size = 4096 if unicodedata.category(symbol) == "Lo" else 128
        candidates = (
            chr(ord(symbol) // page_size * page_size + offset)
            for offset in range(page_size)
        )
        alphabet = "".join(
            char for char in candidates if classify(char) == symbol_class
        )
        _alphabet_cache.update(dict.fromkeys(alphabet, alphabet))
    return _alphabet_cache[symbol]


def _has_reversible_case(symbol: str) -> bool:
    swapped = symbol.swapcase()
    return len(swapped) == 1 and swapped != symbol and swapped.swapcase() == symbol


def _extract_symbols(value: str) -> str:
    return "".join(
        symbol.upper() if _has_reversible_case(symbol) else symbol
        for symbol in _SYMBOL_PATTERN.findall(value)
    )


def _apply_layout(value: str, symbols: str) -> str:
    """Replace the alphanumeric characters of ``value`` with ``symbols``, preserving separators and case."""
    replacements = iter(symbols)
    return _SYMBOL_PATTERN.sub(
        lambda match: (
            next(replacements).lower() if match[0].islower() else next(replacements)
        ),
        value,
    )


def _append_luhn_digit(digits: str) -> str:
    weighted_digits = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return digits + str(-sum(sum(divmod(value, 10)) for value in weighted_digits) % 10)


def _shift_card_number(value: str, shift: ShiftFn) -> str:
    """Shift a card number, preserving the first digit, which identifies the card network."""
    digits = _extract_symbols(value)
    if digits != _append_luhn_digit(digits[:-1]):
        raise ValueError("wrong check digit")
    return _apply_layout(
        value, _append_luhn_digit(digits[0] + _shift_symbols(digits[1:-1], shift))
    )


def _build_iban(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02}{account}"


def _shift_iban(value: str, shift: ShiftFn) -> str:
    symbols = _extract_symbols(value)
    country, account = symbols[:2], symbols[4:]
    if symbols != _build_iban(country, account):
        raise ValueError("wrong check digits")
    return _apply_layout(value, _build_iban(country, _shift_symbols(account, shift)))


def _shift_ssn(value: str, shift: ShiftFn) -> str:
    parts = [int(part) for part in value.split("-")]
    return "{:03}-{:02}-{:04}".format(*_shift_parts(parts, _SSN_PART_RANGES, shift))


def _shift_north_american_phone(value: str, shift: ShiftFn) -> str:
    """Shift a phone number. Its area code and exchange must be assignable, unless ``+1`` marks it as a phone number."""
    digits = _extract_symbols(value)
    codes = (int(digits[-10:-7]), int(digits[-7:-4]))
    line_number = int(digits[-4:])
    allowed_unassigned = _UNASSIGNED_PHONE_CODES if value.startswith("+") else ()
    domains = [
        allowed_unassigned if code in allowed_unassigned else _ASSIGNED_PHONE_CODES
        for code in codes
    ]
    area_code, exchange, line_number = _shift_parts(
        [*codes, line_number], [*domains, range(10_000)], shift
    )
    return _apply_layout(
        value, f"{digits[:-10]}{area_code:03}{exchange:03}{line_number:04}"
    )


def _shift_international_phone(value: str, shift: ShiftFn) -> str:
    """Shift a phone number, preserving the first three digits, which include the country code."""
    digits = _extract_symbols(value)
    return _apply_layout(value, digits[:3] + _shift_symbols(digits[3:], shift))


def _shift_ipv4_address(value: str, shift: ShiftFn) -> str:
    octets = value.split(".")
    shifted = _shift_parts(
        [int(octet) for octet in octets],
        [_OCTET_RANGES_BY_LENGTH[len(octet)] for octet in octets],
        shift,
    )
    return ".".join(map(str, shifted))


def _shift_ipv6_address(value: str, shift: ShiftFn) -> str:
    """Shift an IPv6 address, preserving the first digit, which indicates the network type."""
    ipaddress.IPv6Address(value)
    first, *rest = _extract_symbols(value)
    domains = [string.digits if symbol.isdigit() else "ABCDEF" for symbol in rest]
    return _apply_layout(value, first + "".join(_shift_parts(rest, domains, shift)))


def _shift_day(original_date: date, shift: ShiftFn) -> date:
    """Shift a date, keeping days 1-12 and 13-31 separate so that day/month ambiguity is unchanged."""
    parts = [original_date.year, original_date.month, original_date.day]
    domains = [
        _YEARS,
        _MONTH_NUMBERS,
        _LATE_DAYS if original_date.day in _LATE_DAYS else _MONTH_NUMBERS,
    ]
    while True:
        year, month, day = parts = _shift_parts(parts, domains, shift)
        if day <= monthrange(year, month)[1]:
            return date(year, month, day)


def _shift_date(
    order: str, value: str, shift: ShiftFn, months: Sequence[Sequence[str]] = ()
) -> str:
    """Shift a date string. ``order`` is its field order, e.g. ``"dmy"``, and ``months`` lists the accepted month names."""
    field_pattern = re.compile(r"\b(?!(?:de|of)\b)\w+")
    fields = dict(zip(order, field_pattern.findall(value)))
    month_names = next((names for names in months if fields["m"] in names), None)
    month = month_names.index(fields["m"]) + 1 if month_names else int(fields["m"])
    shifted = _shift_day(
        date(int(fields["y"]), month, int(fields["d"].rstrip(string.ascii_lowercase))),
        shift,
    )

    is_padded = (
        fields["d"].startswith("0")
        if month_names
        else len(fields["m"] + fields["d"]) == 4
    )
    width = 2 if is_padded else 1
    formatted = {
        "y": str(shifted.year),
        "m": f"{shifted.month:0{width}}",
        "d": f"{shifted.day:0{width}}",
    }
    if month_names:
        formatted["m"] = month_names[shifted.month - 1]
    if month_names == _FRENCH_MONTHS:
        formatted["d"] += "er" if formatted["d"] == "1" else ""
    elif not fields["d"].isdigit():
        formatted["d"] += _ORDINAL_SUFFIXES.get(shifted.day, "th")
    replacements = (formatted[name] for name in order)
    return field_pattern.sub(lambda _: next(replacements), value)


def _shift_slashed_date(value: str, shift: ShiftFn) -> str:
    """Shift a slash-separated date, parsed as month-first unless the first number is too large to be a month."""
    return _shift_date(
        "dmy" if int(value.partition("/")[0]) in _LATE_DAYS else "mdy", value, shift
    )


def _shift_opaque_value(value: str, shift: ShiftFn) -> str:
    return _apply_layout(value, _shift_symbols(_extract_symbols(value), shift))


def _shift_email(value: str, shift: ShiftFn) -> str:
    """Shift an email address, preserving the top-level domain."""
    address, _, tld = value.rpartition(".")
    return f"{_shift_opaque_value(address, shift)}.{tld}"


def _number(pattern: str, separators: str = ".-") -> str:
    """Add boundary checks so a number does not match within a word or when ``separators`` join it to more digits."""
    separator_class = f"[{re.escape(separators)}]"
    return rf"(?<![0-9]{separator_class})(?a:{pattern})(?!\w|{separator_class}[0-9])"


def _build_named_month_format(
    order: str, template: str, *months: Sequence[str]
) -> PiiFormat:
    """Build a date format from a regex ``template`` whose ``MONTH`` placeholder matches any name in ``months``."""
    pattern = template.replace(
        "MONTH", f"(?:{'|'.join(name for names in months for name in names)})"
    )
    return PiiFormat(
        "date", _number(pattern, "."), partial(_shift_date, order, months=months)
    )


_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_CARD_PATTERN = r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}"
_NORTH_AMERICAN_PHONE_PATTERN = r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ -]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3}[ -]?\d{4}"
_IPV6_PATTERN = r"[23Ff][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?:::)?"
_CREDENTIAL_NAME_PATTERN = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?"""
_CREDENTIAL_PATTERN = r"""[^\s"',;]{5,}[^\W_]"""
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"

# If several formats match at the same position, the first one that passes validation takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email", r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,}\b", _shift_email
    ),
    PiiFormat(
        "credential",
        _CREDENTIAL_PATTERN,
        _shift_opaque_value,
        lead=rf"""{_CREDENTIAL_NAME_PATTERN}(?:= ?["']?|: ?["'])""",
    ),
    # An unquoted plain word after a colon is more likely prose than a secret, so require a digit or special character.
    PiiFormat(
        "credential",
        _CREDENTIAL_PATTERN,
        _shift_opaque_value,
        lead=rf"""{_CREDENTIAL_NAME_PATTERN}: ?(?=[^\s"',;]*?[\d_@#$%&*+=:])""",
    ),
    PiiFormat("credential", r"[0-9A-Z]{16}\b", _shift_opaque_value, lead="AKIA"),
    PiiFormat("iban", _number(_IBAN_PATTERN), _shift_iban),
    PiiFormat("card", _number(_CARD_PATTERN, "."), _shift_card_number),
    PiiFormat("ssn", _number(r"\d{3}-\d\d-\d{4}", "-"), _shift_ssn),
    PiiFormat(
        "phone", _number(_NORTH_AMERICAN_PHONE_PATTERN), _shift_north_american_phone
    ),
    PiiFormat(
        "phone", _number(r"\+[2-9](?:[ .-]?\d){7,14}"), _shift_international_phone
    ),
    PiiFormat(
        "ip_address", _number(r"\d{1,3}(?:\.\d{1,3}){3}", "."), _shift_ipv4_address
    ),
    PiiFormat("ip_address", _number(_IPV6_PATTERN, ".:"), _shift_ipv6_address),
    PiiFormat(
        "date",
        _number(r"\d{4}-\d\d-\d\d", "-") + r"|(?a:\d{4}-\d\d-\d\d(?=T\d))",
        partial(_shift_date, "ymd"),
    ),
    PiiFormat("date", _number(r"\d\d?/\d\d?/\d{4}", "/"), _shift_slashed_date),
    PiiFormat(
        "date", _number(r"\d\d?\.\d\d?\.\d{4}", "."), partial(_shift_date, "dmy")
    ),
    _build_named_month_format(
        "mdy",
        rf"MONTH {_DAY_PATTERN},? \d{{4}}",
        _ENGLISH_MONTHS,
        _ENGLISH_MONTH_ABBREVIATIONS,
    ),
    _build_named_month_format(
        "dmy",
        rf"{_DAY_PATTERN} (?:of )?MONTH,? \d{{4}}",
        _ENGLISH_MONTHS,
        _ENGLISH_MONTH_ABBREVIATIONS,
    ),
    _build_named_month_format("dmy", r"(?:1er|\d\d?) MONTH \d{4}", _FRENCH_MONTHS),
    _build_named_month_format("dmy", r"\d\d?\.? MONTH \d{4}", _GERMAN_MONTHS),
    _build_named_month_format(
        "dmy", r"\d\d? (?:de )?MONTH (?:de )?\d{4}", _SPANISH_MONTHS
    ),
)
