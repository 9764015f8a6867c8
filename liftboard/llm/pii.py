"""Format-preserving pseudonymisation of PII, using only Spark SQL expressions and no shuffle.

Each value that matches a known format and passes validation is parsed as a mixed-radix number, permuted with a key
and rendered in the same format. Card numbers and dates therefore stay valid, and lengths are preserved. The mapping
is deterministic across documents, collision-free, and reversible with the key.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.llm.expressions import let, matches, replace_matches
from liftboard.llm.feistel import permute, place

# Each character is replaced by one from the same alphabet. Characters outside these alphabets are left unchanged.
ASCII_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
LATIN_ALPHABETS = (
    *ASCII_ALPHABETS,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
HEX_PRESERVING_ALPHABETS = (
    string.digits,
    "abcdef",
    "ABCDEF",
    "ghijklmnopqrstuvwxyz",
    "GHIJKLMNOPQRSTUVWXYZ",
)


@dataclass(frozen=True)
class PiiFormat:
    """A PII format, defined by regexes for a sensitive body and a non-sensitive prefix (head) and suffix (tail).

    The regexes must not contain capturing groups. By default every match is valid, and the body is permuted
    character by character.
    """

    name: str
    body: str
    head: str = ""
    tail: str = ""
    alphabets: tuple[str, ...] = ASCII_ALPHABETS

    @property
    def pattern(self) -> str:
        return "".join(
            f"(?:{part})" for part in (self.head, self.body, self.tail) if part
        )

    def part(self, value: Column, group_index: int) -> Column:
        return F.regexp_extract(
            value, f"^({self.head})({self.body})({self.tail})$", group_index
        )

    @property
    def _character(self) -> str:
        return f"[{''.join(self.alphabets)}]"

    def _alphabet(self, char: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.lit(alphabet).contains(char), alphabet)
                for alphabet in self.alphabets
            )
        )

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    def read(self, value: Column) -> Column:
        """Parse the value into an array of mixed-radix digits."""

        def to_digit(char: Column) -> Column:
            return let(
                self._alphabet(char),
                lambda alphabet: place(
                    F.position(char, alphabet) - 1, F.length(alphabet)
                ),
            )

        return F.transform(matches(self.part(value, 2), self._character), to_digit)

    def write(self, value: Column, digits: Column) -> Column:
        """Render mixed-radix ``digits`` in the format of ``value``."""
        body = self.part(value, 2)
        new_chars = F.zip_with(
            matches(body, self._character),
            digits,
            lambda old, new: F.substring(
                self._alphabet(old), new["digit"].cast("int") + 1, 1
            ),
        )
        return F.concat(
            self.part(value, 1),
            replace_matches(body, self._character, new_chars),
            self.part(value, 3),
        )


class Card(PiiFormat):
    """A payment card number. The first digit is preserved and the Luhn check digit is recomputed."""

    @staticmethod
    def _luhn_remainder(value: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        digits = F.reverse(matches(value, r"\d")).cast("array<int>")
        terms = F.transform(
            digits, lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit)
        )
        return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10

    def is_valid(self, value: Column) -> Column:
        return self._luhn_remainder(value) == 0

    def write(self, value: Column, digits: Column) -> Column:
        def append_check_digit(base: Column) -> Column:
            return F.concat(
                base,
                F.pmod(
                    -self._luhn_remainder(F.concat(base, F.lit("0"))), F.lit(10)
                ).cast("string"),
            )

        return let(
            F.regexp_replace(super().write(value, digits), r"\d$", ""),
            append_check_digit,
        )


class Iban(PiiFormat):
    """An IBAN. The country code is preserved and the ISO 7064 mod 97 check digits are recomputed."""

    def _remainder(self, value: Column) -> Column:
        chars = matches(F.concat(self.part(value, 2), self.part(value, 1)), r"\w")
        numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )

    def is_valid(self, value: Column) -> Column:
        return (self._remainder(value) == 1) & F.substring(value, 3, 2).between(
            "02", "98"
        )

    def write(self, value: Column, digits: Column) -> Column:
        zeroed_iban = F.overlay(super().write(value, digits), F.lit("00"), 3)
        return let(
            zeroed_iban,
            lambda iban: F.overlay(
                iban, F.format_string("%02d", 98 - self._remainder(iban)), 3
            ),
        )


class SocialSecurityNumber(PiiFormat):
    """A US SSN with area 001 to 899 (excluding 666), group 01 to 99 and serial 0001 to 9999."""

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike("^(?:000|666|9)|-00-|-0000")

    def read(self, value: Column) -> Column:
        area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
        return F.array(
            place(area - 1 - (area > 666).cast("int"), 898),
            place(group - 1, 99),
            place(serial - 1, 9999),
        )

    def write(self, value: Column, digits: Column) -> Column:
        area, group, serial = (digits[i]["digit"] + 1 for i in range(3))
        return F.format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )


class Ipv4Address(PiiFormat):
    """An IPv4 address. The number of digits in each octet is preserved."""

    @staticmethod
    def _range(octet: Column) -> tuple[Column, Column]:
        bounds = F.lit([0, 10, 100, 256])
        return bounds[F.length(octet) - 1], bounds[F.length(octet)]

    def is_valid(self, value: Column) -> Column:
        return F.forall(
            matches(value, r"\d+"),
            lambda octet: octet.cast("int").between(self._range(octet)[0], 255),
        )

    def read(self, value: Column) -> Column:
        def to_digit(octet: Column) -> Column:
            start, stop = self._range(octet)
            return place(octet.cast("int") - start, stop - start)

        return F.transform(matches(value, r"\d+"), to_digit)

    def write(self, value: Column, digits: Column) -> Column:
        octets = F.zip_with(
            matches(value, r"\d+"),
            digits,
            lambda old, new: self._range(old)[0] + new["digit"],
        )
        return F.array_join(octets.cast("array<string>"), ".")


@dataclass(frozen=True)
class Date(PiiFormat):
    """A date from 1900 to 2099, with fields in ``order``. A date maps to the same pseudonym in every date format."""

    order: str = "ymd"

    # The 73,049 days in the range are encoded as two mixed-radix digits.
    FIRST_DAY = "1900-01-01"
    HIGH_RADIX, LOW_RADIX = 17, 4297

    def _day_number(self, value: Column) -> Column:
        iso_date = F.concat_ws(
            "-", *(matches(value, r"\d+")[self.order.index(field)] for field in "ymd")
        )
        return F.datediff(iso_date.try_cast("date"), F.lit(self.FIRST_DAY).cast("date"))

    def is_valid(self, value: Column) -> Column:
        return self._day_number(value).between(0, self.HIGH_RADIX * self.LOW_RADIX - 1)

    def read(self, value: Column) -> Column:
        day_number = self._day_number(value)
        low_radix = self.LOW_RADIX
        return F.array(
            place(F.floor(day_number / low_radix), self.HIGH_RADIX),
            place(day_number % low_radix, low_radix),
        )

    def write(self, value: Column, digits: Column) -> Column:
        day_number = (digits[0]["digit"] * self.LOW_RADIX + digits[1]["digit"]).cast(
            "int"
        )
        fields = F.split(
            F.date_add(F.lit(self.FIRST_DAY).cast("date"), day_number).cast("string"),
            "-",
        )
        return replace_matches(
            value,
            r"\d+",
            F.array(*(fields["ymd".index(field)] for field in self.order)),
        )


# If several formats match at the same position, the first one listed takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        body=r"[\p{L}\d._%+-]{1,64}+@[\p{L}\d-]{1,63}(?:\.[\p{L}\d-]{1,63}){0,8}",
        tail=r"\.\p{L}{2,24}",
        alphabets=LATIN_ALPHABETS,
    ),
    PiiFormat(
        "secret",
        head=r"""(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)["']? {0,3}[:=] {0,3}["']?""",
        body=r"[\w+/-]{8,}+",
        alphabets=HEX_PRESERVING_ALPHABETS,
    ),
    PiiFormat("secret", head="AKIA|ghp_|sk_live_", body="[A-Za-z0-9]{16,}+"),
    Iban(
        "iban",
        head=r"[A-Z]{2}\d\d",
        body=r"[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{1,4}\b){2,7}",
    ),
    Card(
        "card",
        head=r"\d",
        body=r"\d{11,17}|\d{3}(?:[ -]\d{4}){2}[ -]\d{3}|\d{3}[ -]\d{6}[ -]\d{4}",
        tail=r"\d",
    ),
    SocialSecurityNumber("ssn", r"\d{3}-\d\d-\d{4}"),
    Ipv4Address("ipv4", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"),
    Date("date", r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d"),
    Date("date", r"\d\d\.\d\d\.\d{4}", order="dmy"),
    Date("date", r"\d\d/\d\d/\d{4}", order="mdy"),
    PiiFormat(
        "phone",
        head=r"(?:\+1[ .-]?)?",
        body=r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
    ),
    PiiFormat(
        "phone",
        head=r"\+\d{1,3}[ .-]|\+\d",
        body=r"(?:\(\d{1,4}\) ?)?\d(?:[ -]?\d){6,11}",
    ),
)


def _transform_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    if not key:
        raise ValueError("pseudonyms need a key")
    pattern = (
        f"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in formats)})(?![A-Za-z0-9])"
    )

    def permute_value(value: Column, format_index: Column) -> Column:
        def select_by_format(choices: list[Column]) -> Column:
            return F.coalesce(
                *(F.when(format_index == i, choice) for i, choice in enumerate(choices))
            )

        parsed = select_by_format([fmt.read(value) for fmt in formats])
        permuted = permute(
            parsed, key, F.lit([fmt.name for fmt in formats])[format_index], inverse
        )
        formatted = let(
            permuted,
            lambda digits: select_by_format(
                [fmt.write(value, digits) for fmt in formats]
            ),
        )
        return F.when(
            select_by_format([fmt.is_valid(value) for fmt in formats]), formatted
        ).otherwise(value)

    def map_value(value: Column) -> Column:
        format_indices = (
            F.when(value.rlike(f"^{fmt.pattern}$"), i) for i, fmt in enumerate(formats)
        )
        return let(
            F.coalesce(*format_indices),
            lambda format_index: permute_value(value, format_index),
        )

    def replace_values(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            replace_matches(text, pattern, F.transform(values, map_value)),
        ).otherwise(text)

    return let(matches(text, pattern), replace_values)


def pseudonymise_text(
    text: Column, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Replace every valid PII value with its pseudonym. A digest of the key is embedded in the query plan."""
    return _transform_pii(text, key, formats, inverse=False)


def restore_text(
    text: Column, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Reverse :func:`pseudonymise_text`, given the same key."""
    return _transform_pii(text, key, formats, inverse=True)


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymise PII in the ``text`` column, preserving its character count.

    Matches that fail validation, such as 30 February or a card number with a wrong check digit, are left unchanged,
    as are null and empty texts and all other columns. Rows are processed independently, regardless of duplicates or
    text length. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("text", pseudonymise_text(F.col("text"), key, formats))
