"""Detection patterns, validation and format-preserving permutations for each kind of PII."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    contains,
    conv,
    date_add,
    datediff,
    endswith,
    floor,
    format_string,
    get,
    length,
    lit,
    lpad,
    map_from_arrays,
    overlay,
    pmod,
    position,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cutline.llm.columns import bind_once, find_all

# A keyed permutation of mixed-radix numbers: (digits, bases) -> permuted digits.
PermuteFn = Callable[[Column, Column], Column]

# Each character maps to one in the same alphabet. Characters outside these alphabets are unchanged.
ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
]

# Dates from 1900 to 2099 are encoded as a two-digit mixed-radix offset in days from FIRST_DAY.
FIRST_DAY = date(1900, 1, 1)
DAY_BASES = [17, 4297]


@dataclass(frozen=True)
class PiiFormat:
    """Detection and replacement rules for one PII format.

    Attributes:
        pattern: Java regex that matches candidate values.
        replace: Returns a candidate's pseudonym, or null if it fails validation.
        clue: Short prefilter regex that must match within every candidate. Texts that match no
            format's prefilter are skipped.
    """

    kind: str
    pattern: str
    replace: Callable[[Column, PermuteFn], Column]
    clue: str = r"\d"


def _split_characters(value: Column) -> Column:
    return find_all(value, "(?s).")


def _permute_characters(value: Column, permute: PermuteFn) -> Column:
    """Permute letters and digits. Separators stay in place and do not affect the permutation."""

    def annotate_char(char: Column, index: Column) -> Column:
        matching = F.filter(lit(ALPHABETS), lambda alphabet: contains(alphabet, char))
        return struct(
            char.alias("char"), index.alias("at"), get(matching, 0).alias("alphabet")
        )

    def build_mapping(permutable: Column) -> Column:
        digits = transform(permutable, lambda x: position(x["char"], x["alphabet"]) - 1)
        bases = transform(permutable, lambda x: length(x["alphabet"]))
        permuted = zip_with(
            permutable["alphabet"],
            permute(digits, bases),
            lambda alphabet, digit: substring(alphabet, digit + 1, 1),
        )
        return map_from_arrays(permutable["at"], permuted)

    def apply_mapping(mapping: Column) -> Column:
        return transform(
            _split_characters(value), lambda char, i: coalesce(mapping[i], char)
        )

    annotated = transform(_split_characters(value), annotate_char)
    permutable = F.filter(annotated, lambda x: x["alphabet"].isNotNull())
    return array_join(
        bind_once(bind_once(permutable, build_mapping), apply_mapping), ""
    )


def _permute_between(
    prefix_regex: str, suffix_regex: str = ""
) -> Callable[[Column, PermuteFn], Column]:
    """Return a function that permutes a value while preserving the matched prefix and suffix."""

    def replace(value: Column, permute: PermuteFn) -> Column:
        pattern = f"^({prefix_regex})(.*?)({suffix_regex})$"
        prefix, body, suffix = (
            regexp_extract(value, pattern, group) for group in (1, 2, 3)
        )
        return concat(
            prefix, bind_once(body, lambda x: _permute_characters(x, permute)), suffix
        )

    return replace


def _luhn_check_digit(number: Column) -> Column:
    """Compute the Luhn check digit expected in the last position of ``number``."""
    digits = _split_characters(reverse(regexp_replace(number, r"\D|\d$", ""))).cast(
        "array<int>"
    )
    weighted = transform(digits, lambda digit, i: digit * (2 - i % 2))
    total = aggregate(weighted, lit(0), lambda acc, n: acc + n + (n > 9).cast("int"))
    return pmod(-total, lit(10)).cast("string")


def _permute_card_number(value: Column, permute: PermuteFn) -> Column:
    """Permute a card number, keeping its first (network) digit and a valid Luhn checksum."""
    permuted = _permute_between(r"\d", r"\d")(value, permute)
    pseudonym = bind_once(
        permuted,
        lambda number: overlay(number, _luhn_check_digit(number), length(number)),
    )
    return when(endswith(value, _luhn_check_digit(value)), pseudonym)


def _iban_check_digits(iban: Column) -> Column:
    """Compute the two IBAN check digits expected after the country code."""
    compact = F.replace(iban, lit(" "))
    rotated = concat(substring(compact, 5, 99), substring(compact, 1, 2), lit("00"))
    values = transform(
        _split_characters(rotated), lambda char: conv(char, 36, 10).cast("int")
    )
    remainder = aggregate(
        values, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _permute_iban(value: Column, permute: PermuteFn) -> Column:
    """Permute an IBAN, keeping its country code and a valid mod-97 checksum."""
    permuted = _permute_between(".{4}")(value, permute)
    pseudonym = bind_once(
        permuted, lambda iban: overlay(iban, _iban_check_digits(iban), 3)
    )
    return when(substring(value, 3, 2) == _iban_check_digits(value), pseudonym)


def _permute_ssn(value: Column, permute: PermuteFn) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, nonzero group and serial."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, bind_once(permute(digits, lit([898, 99, 9999])), format_ssn))


def _permute_ip_address(value: Column, permute: PermuteFn) -> Column:
    """Permute an IPv4 address. Each octet stays below 256 and keeps its number of digits."""
    parts = split(value, r"\.")
    octets = parts.cast("array<int>")
    lower_bounds = transform(parts, lambda part: lit([0, 10, 100])[length(part) - 1])
    bases = transform(parts, lambda part: lit([10, 90, 156])[length(part) - 1])
    permuted = permute(
        zip_with(octets, lower_bounds, lambda octet, low: octet - low), bases
    )
    formatted = zip_with(
        permuted, lower_bounds, lambda digit, low: (digit + low).cast("string")
    )
    return when(array_max(octets) <= 255, array_join(formatted, "."))


def _date_format(pattern: str, to_iso: str, from_iso: str) -> PiiFormat:
    """Build a ``PiiFormat`` that maps valid dates to valid dates, consistently across formats."""

    def replace(value: Column, permute: PermuteFn) -> Column:
        high, low = DAY_BASES
        iso_date = regexp_replace(value, r"(\d+)\D(\d+)\D(\d+)", to_iso)
        day_offset = datediff(iso_date.try_cast("date"), lit(FIRST_DAY))
        permuted = permute(
            array(floor(day_offset / low), day_offset % low), lit(DAY_BASES)
        )
        new_date = bind_once(
            permuted,
            lambda digits: date_add(lit(FIRST_DAY), digits[0] * low + digits[1]),
        )
        formatted = regexp_replace(
            new_date.cast("string"), r"(\d+)-(\d+)-(\d+)", from_iso
        )
        return when(day_offset.between(0, high * low - 1), formatted)

    return PiiFormat("date", pattern, replace)


_OCTET = r"(?:0|[1-9]\d{0,2})"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?"""
_KEY_PREFIX = "AKIA|gh[pousr]_"

# If two formats match at the same position, the one listed first takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[\p{L}\d-]{1,63}(?:\.[\p{L}\d-]{1,63}){1,8}",
        _permute_between("", "@.*"),
        clue="@",
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _permute_card_number,
    ),
    PiiFormat(
        "iban", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?", _permute_iban
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _permute_ssn),
    PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _permute_ip_address),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\d){7,14}",
        _permute_between(r"\+\d{1,3}\D|\+\d|"),
    ),
    _date_format(r"\d{4}-\d\d-\d\d", "$1-$2-$3", "$1-$2-$3"),
    _date_format(r"\d\d/\d\d/\d{4}", "$3-$1-$2", "$2/$3/$1"),
    _date_format(r"\d\d\.\d\d\.\d{4}", "$3-$2-$1", "$3.$2.$1"),
    PiiFormat(
        "secret",
        rf"{_SECRET_LABEL}(?=[\w+/-]{{0,255}}\d)[\w+/-]{{8,256}}",
        _permute_between(_SECRET_LABEL),
    ),
    PiiFormat(
        "secret",
        rf"(?:{_KEY_PREFIX})[A-Za-z\d]{{16,256}}",
        _permute_between(_KEY_PREFIX),
        clue=_KEY_PREFIX,
    ),
)
