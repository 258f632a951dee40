"""PII formats, each with a detection pattern, a validator and a format-preserving rewrite.

Patterns test only properties that the rewrite preserves, and valid values stay valid. A pseudonym
is therefore detected at exactly the same position as the original, making the rewrite reversible.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.expressions import all_matches, let, replace_matches

# Takes an array of symbols, their radices and a tweak, and returns the permuted symbols.
Permutation = Callable[[Column, Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """One format of a PII type. The callables only receive values that match ``pattern``."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return all_matches(value, "[0-9]").cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return replace_matches(value, "[0-9]", digits.cast("array<string>"))


def _permute_digits(
    digits: Column, prefix_length: Column, kind: str, permute: Permutation
) -> Column:
    """Permute all digits except the first ``prefix_length``."""
    suffix = F.slice(digits, prefix_length + 1, F.size(digits))
    permuted = let(
        F.array_repeat(F.lit(10), F.size(digits)),
        lambda radices: permute(suffix, radices, F.lit(kind)),
    )
    return F.concat(F.slice(digits, 1, prefix_length), permuted)


# Payment cards: preserve the leading network digit and recompute the Luhn check digit.


def _card_payload(value: Column) -> Column:
    return _extract_digits(F.left(value, F.length(value) - 1))


def _luhn_check_digit(payload: Column) -> Column:
    doubled = F.lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
    terms = F.transform(
        F.reverse(payload),
        lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return F.pmod(F.aggregate(terms, F.lit(0), lambda acc, term: acc - term), F.lit(10))


def _is_valid_card(value: Column) -> Column:
    return _luhn_check_digit(_card_payload(value)) == F.substring(value, -1, 1).cast(
        "int"
    )


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    payload = _permute_digits(_card_payload(value), F.lit(1), "card", permute)
    return _replace_digits(
        value,
        let(payload, lambda digits: F.array_append(digits, _luhn_check_digit(digits))),
    )


# IBANs: preserve the country code and all other letters, and recompute the mod-97 check digits.


def _with_iban_check_digits(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 2), F.lit("00"))
    check_digits = 98 - F.aggregate(
        all_matches(rotated, "[^ ]"), F.lit(0), update_remainder
    )
    return F.overlay(value, F.lpad(check_digits.cast("string"), 2, "0"), 3, 2)


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    digits = _permute_digits(_extract_digits(value), F.lit(2), "iban", permute)
    return let(_replace_digits(value, digits), _with_iban_check_digits)


# Phone numbers: preserve the country code. North American numbers map to the same digits with or
# without the +1 prefix.


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    prefix_length = (
        F.when(value.startswith("+1"), 1).when(value.startswith("+"), 3).otherwise(0)
    )
    return _replace_digits(
        value, _permute_digits(_extract_digits(value), prefix_length, "phone", permute)
    )


# Social Security numbers: valid areas are 001-899 except 666, groups 01-99 and serials 0001-9999.


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    def format_ssn(ranks: Column) -> Column:
        new_area = ranks[0] + 1 + (ranks[0] + 1 >= 666).cast("int")
        return F.format_string("%03d-%02d-%04d", new_area, ranks[1] + 1, ranks[2] + 1)

    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(permute(ranks, F.lit([898, 99, 9999]), F.lit("ssn")), format_ssn)


# IPv4 addresses: each octet stays within its range (0-9, 00-09, 10-99, 000-099 or 100-255), which
# preserves its width.


def _is_valid_ipv4(value: Column) -> Column:
    return F.array_max(all_matches(value, "[0-9]+").cast("array<int>")) <= 255


def _pseudonymize_ipv4(value: Column, permute: Permutation) -> Column:
    def lookup_by_width(
        octet: Column, padded: list[int], unpadded: list[int]
    ) -> Column:
        by_width = F.when(octet.startswith("0"), F.lit(padded)).otherwise(
            F.lit(unpadded)
        )
        return by_width[F.length(octet) - 1]

    def get_range_start(octet: Column) -> Column:
        return lookup_by_width(octet, padded=[0, 0, 0], unpadded=[0, 10, 100])

    def format_octet(octet: Column, rank: Column) -> Column:
        return F.lpad(
            (get_range_start(octet) + rank).cast("string"), F.length(octet), "0"
        )

    octets = all_matches(value, "[0-9]+")
    ranks = F.transform(
        octets, lambda octet: octet.cast("int") - get_range_start(octet)
    )
    range_sizes = F.transform(
        octets, lambda octet: lookup_by_width(octet, [10, 10, 100], [10, 90, 156])
    )
    permuted = let(range_sizes, lambda radices: permute(ranks, radices, F.lit("ipv4")))
    return F.array_join(F.zip_with(octets, permuted, format_octet), ".")


# Dates: permute over the 17 x 4,297 days from 1900 to 2099. All formats share one permutation.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_N_PERIODS, _DAYS_PER_PERIOD = 17, 4297

# Each cycle-walking step has a 3 in 5 chance of giving a day after the 12th. Fewer than one key
# in 10^20 has a date that exceeds this limit.
_MAX_CYCLE_WALK_STEPS = 64


def _permute_date(day: Column, permute: Permutation) -> Column:
    offset = F.datediff(day, F.lit(_FIRST_DAY))
    symbols = F.array(F.floor(offset / _DAYS_PER_PERIOD), offset % _DAYS_PER_PERIOD)
    permuted = permute(symbols, F.lit([_N_PERIODS, _DAYS_PER_PERIOD]), F.lit("date"))
    new_offset = let(permuted, lambda parts: parts[0] * _DAYS_PER_PERIOD + parts[1])
    return F.date_add(F.lit(_FIRST_DAY), new_offset)


def _build_date_format(pattern: str, date_format: str, from_day: int = 1) -> PiiFormat:
    """Build a format for dates whose day of month is at least ``from_day``.

    The rewrite uses cycle walking: it reapplies the permutation until the day is in that range.
    """

    def is_valid(value: Column) -> Column:
        day = F.try_to_date(value, date_format)
        return day.between(_FIRST_DAY, _LAST_DAY) & (F.dayofmonth(day) >= from_day)

    def rewrite(value: Column, permute: Permutation) -> Column:
        def cycle_walk(day: Column, step: Column) -> Column:
            is_done = (step > 1) & (F.dayofmonth(day) >= from_day)
            return F.when(is_done, day).otherwise(_permute_date(day, permute))

        steps = F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS))
        return F.date_format(
            F.aggregate(steps, F.try_to_date(value, date_format), cycle_walk),
            date_format,
        )

    return PiiFormat("date", pattern, rewrite, is_valid)


# Email addresses: each character before the top-level domain is permuted within its alphabet,
# preserving case. Characters from other scripts are left unchanged.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    lowercase = "".join(_ALPHABETS)
    charset = lowercase + lowercase.upper()
    sizes = [len(alphabet) for alphabet in _ALPHABETS * 2]
    starts = F.lit(list(accumulate(sizes[:-1], initial=1)))
    char_pattern = rf"[{charset}](?=.*\.)"

    def encode_char(character: Column) -> Column:
        position = F.position(character, F.lit(charset))
        alphabet_index = F.size(F.filter(starts, lambda start: start <= position)) - 1
        start = starts[alphabet_index]
        size = F.lit(sizes)[alphabet_index]
        return F.struct(
            start.alias("first"), size.alias("size"), (position - start).alias("rank")
        )

    def permute_chars(encoded: Column) -> Column:
        ranks = permute(encoded["rank"], encoded["size"], F.lit("email"))
        positions = F.zip_with(
            encoded["first"], ranks, lambda start, rank: start + rank
        )
        return F.transform(
            positions, lambda position: F.lit(charset).substr(position, F.lit(1))
        )

    replacements = let(
        F.transform(all_matches(value, char_pattern), encode_char), permute_chars
    )
    return replace_matches(value, char_pattern, replacements)


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}\d)?)",
        _pseudonymize_iban,
        lambda value: _with_iban_check_digits(value) == value,
    ),
    PiiFormat(
        "card",
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        _pseudonymize_card,
        _is_valid_card,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn, _is_valid_ssn),
    PiiFormat(
        "ipv4",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _pseudonymize_ipv4,
        _is_valid_ipv4,
    ),
    _build_date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    _build_date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    _build_date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    # A day-first date is only unambiguous if the day is above 12, so the pseudonym's must be too.
    _build_date_format(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy", from_day=13),
)
