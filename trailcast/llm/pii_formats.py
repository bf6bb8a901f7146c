"""PII formats for pseudonymisation: how each is detected, validated, encoded as digits and decoded back to text.

A digit is a struct of a ``value`` and its ``radix``. Writing any in-range digit values produces a valid string
that preserves the length and punctuation of the original and reads back as the same values.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailcast.functions.arrays import array_literal
from trailcast.llm.expressions import find_all, let, replace_each

_DIGIT = "[0-9]"
_NUMBER = "[0-9]+"


def _digit_struct(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("int").alias("value"), F.lit(radix).cast("int").alias("radix")
    )


def _extract_numbers(match: Column, pattern: str) -> Column:
    return find_all(match, pattern).cast("array<int>")


def _to_decimal_digits(values: Column) -> Column:
    return F.transform(values, lambda value: _digit_struct(value, 10))


def _replace_numbers(match: Column, pattern: str, numbers: Column) -> Column:
    return replace_each(match, pattern, numbers.cast("array<string>"))


@dataclass(frozen=True)
class PiiFormat:
    """Base class for a ``kind`` of PII, detected by the Java regex ``pattern``."""

    kind: str
    pattern: str

    def is_valid(self, match: Column) -> Column:
        """Check constraints that the regex cannot express, such as a checksum."""
        return F.lit(True)

    def read(self, match: Column) -> Column:
        raise NotImplementedError

    def write(self, match: Column, values: Column) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class CharacterFormat(PiiFormat):
    """Replaces each character matching ``changing`` with one from the same alphabet in ``alphabets``."""

    changing: str
    alphabets: Sequence[str]

    def _alphabet(self, character: Column) -> Column:
        return F.filter(
            array_literal(self.alphabets, "string"),
            lambda alphabet: alphabet.contains(character),
        )[0]

    def read(self, match: Column) -> Column:
        def to_digit(character: Column) -> Column:
            alphabet = self._alphabet(character)
            return _digit_struct(
                F.position(character, alphabet) - 1, F.length(alphabet)
            )

        return F.transform(find_all(match, self.changing), to_digit)

    def write(self, match: Column, values: Column) -> Column:
        def to_character(original: Column, value: Column) -> Column:
            return F.substring(self._alphabet(original), value + 1, 1)

        return replace_each(
            match,
            self.changing,
            F.zip_with(find_all(match, self.changing), values, to_character),
        )


class CardNumber(PiiFormat):
    """Payment card number. Preserves the first digit (the card network) and recomputes the Luhn check digit."""

    @staticmethod
    def _luhn_sum(digits: Column) -> Column:
        doubled = array_literal([0, 2, 4, 6, 8, 1, 3, 5, 7, 9], "int")
        terms = F.transform(
            F.reverse(digits),
            lambda d, index: F.when(index % 2 == 1, F.get(doubled, d)).otherwise(d),
        )
        return F.aggregate(terms, F.lit(0), lambda total, term: total + term)

    def is_valid(self, match: Column) -> Column:
        return self._luhn_sum(_extract_numbers(match, _DIGIT)) % 10 == 0

    def read(self, match: Column) -> Column:
        return _to_decimal_digits(
            _extract_numbers(F.substring(match, 2, F.length(match) - 2), _DIGIT)
        )

    def write(self, match: Column, values: Column) -> Column:
        payload = F.array_prepend(values, F.substring(match, 1, 1).cast("int"))
        check_digit = F.pmod(-self._luhn_sum(F.array_append(payload, 0)), F.lit(10))
        return _replace_numbers(match, _DIGIT, F.array_append(payload, check_digit))


class BankAccount(PiiFormat):
    """IBAN. Preserves the letters and recomputes the two check digits."""

    @staticmethod
    def _remainder(iban: Column) -> Column:
        def update_remainder(remainder: Column, character: Column) -> Column:
            return (
                F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast(
                    "int"
                )
                % 97
            )

        rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
        return F.aggregate(find_all(rotated, "[A-Z0-9]"), F.lit(0), update_remainder)

    def is_valid(self, match: Column) -> Column:
        return F.substring(match, 3, 2).between("02", "98") & (
            self._remainder(match) == 1
        )

    def read(self, match: Column) -> Column:
        return _to_decimal_digits(_extract_numbers(F.substr(match, F.lit(5)), _DIGIT))

    def write(self, match: Column, values: Column) -> Column:
        zeroed_iban = _replace_numbers(
            match, _DIGIT, F.concat(array_literal([0, 0], "int"), values)
        )
        return let(
            zeroed_iban,
            lambda iban: F.overlay(
                iban, F.format_string("%02d", 98 - self._remainder(iban)), 3
            ),
        )


class SocialSecurityNumber(PiiFormat):
    """US SSN. The area ranges from 1 to 899, excluding 666, and the group and serial are non-zero."""

    def read(self, match: Column) -> Column:
        area, group, serial = (
            _extract_numbers(match, _NUMBER)[part] for part in range(3)
        )
        area_index = area - 1 - (area > 666).cast("int")
        return F.array(
            _digit_struct(area_index, 898),
            _digit_struct(group - 1, 99),
            _digit_struct(serial - 1, 9999),
        )

    def write(self, match: Column, values: Column) -> Column:
        area = values[0] + 1
        return F.format_string(
            "%03d-%02d-%04d",
            area + (area >= 666).cast("int"),
            values[1] + 1,
            values[2] + 1,
        )


class NorthAmericanPhone(PiiFormat):
    """Replaces the last ten digits. A valid leading digit (2 to 9) in the area code or exchange remains valid."""

    @staticmethod
    def _ranges(match: Column) -> Column:
        def get_digit_range(digit: Column, index: Column) -> Column:
            low, high = (
                F.when(index.isin(0, 3) & condition, 2)
                for condition in (digit >= 2, digit < 2)
            )
            return F.struct(
                digit.alias("digit"),
                F.zeroifnull(low).alias("low"),
                F.nvl(high, F.lit(10)).alias("high"),
            )

        return F.transform(
            F.slice(_extract_numbers(match, _DIGIT), -10, 10), get_digit_range
        )

    def read(self, match: Column) -> Column:
        return F.transform(
            self._ranges(match),
            lambda r: _digit_struct(r["digit"] - r["low"], r["high"] - r["low"]),
        )

    def write(self, match: Column, values: Column) -> Column:
        digits = _extract_numbers(match, _DIGIT)
        national_digits = F.zip_with(
            values, self._ranges(match), lambda value, r: value + r["low"]
        )
        return _replace_numbers(
            match,
            _DIGIT,
            F.concat(F.slice(digits, 1, F.size(digits) - 10), national_digits),
        )


class IpAddress(PiiFormat):
    """IPv4 address. Preserves the number of digits in each octet."""

    @staticmethod
    def _by_length(octet: Column, *choices: int) -> Column:
        return F.element_at(array_literal(choices, "int"), F.length(octet))

    def read(self, match: Column) -> Column:
        def to_digit(octet: Column) -> Column:
            return _digit_struct(
                octet.cast("int") - self._by_length(octet, 0, 10, 100),
                self._by_length(octet, 10, 90, 156),
            )

        return F.transform(find_all(match, _NUMBER), to_digit)

    def write(self, match: Column, values: Column) -> Column:
        octets = F.zip_with(
            find_all(match, _NUMBER),
            values,
            lambda old, new: new + self._by_length(old, 0, 10, 100),
        )
        return _replace_numbers(match, _NUMBER, octets)


@dataclass(frozen=True)
class CalendarDate(PiiFormat):
    """A valid date from 1900 to 2099 in the date format ``layout``. The range spans exactly 4297 * 17 days."""

    layout: str

    def _day_no(self, match: Column) -> Column:
        fields = [
            F.substring(match, self.layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        ]
        return F.datediff(
            F.concat_ws("-", *fields).try_cast("date"), F.lit("1900-01-01")
        )

    def is_valid(self, match: Column) -> Column:
        return self._day_no(match).between(0, 4297 * 17 - 1)

    def read(self, match: Column) -> Column:
        return let(
            self._day_no(match),
            lambda day: F.array(
                _digit_struct(F.floor(day / 17), 4297), _digit_struct(day % 17, 17)
            ),
        )

    def write(self, match: Column, values: Column) -> Column:
        iso_date = F.date_add(F.lit("1900-01-01"), values[0] * 17 + values[1]).cast(
            "string"
        )
        replacement = (
            self.layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return F.regexp_replace(iso_date, "(.+)-(.+)-(.+)", replacement)


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_LETTERS_AND_DIGITS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEX_PRESERVING_ALPHABETS = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)

# If two patterns match at the same position, the one listed first takes precedence.
FORMATS = (
    CharacterFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        changing=r"[A-Za-z0-9](?=.*\.)",
        alphabets=_LETTERS_AND_DIGITS,
    ),
    CharacterFormat(
        "access_key",
        r"A[KS]IA[A-Z0-9]{16}",
        changing=r"(?<=....).",
        alphabets=("234567", "0189", string.ascii_uppercase),
    ),
    CharacterFormat(
        "secret",
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?(?=[\w/+-]{0,255}\d)[\w/+-]{8,256}+"?""",
        changing=r"[A-Za-z0-9](?!.*[=:])",
        alphabets=_HEX_PRESERVING_ALPHABETS,
    ),
    BankAccount(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d[A-Z0-9]{0,2})?)",
    ),
    CardNumber(
        "card", r"(?<!\d\.)[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
    ),
    SocialSecurityNumber("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    NorthAmericanPhone(
        "phone",
        r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}",
    ),
    CharacterFormat(
        "phone",
        r"\+[2-9](?:[ -]?\d){7,14}",
        changing=r"(?<!\+)\d",
        alphabets=(string.digits,),
    ),
    IpAddress("ip_address", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    CalendarDate("date", r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    CalendarDate("date", r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    CalendarDate("date", r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
)
