"""Column expressions that validate regex matches with checksums and range checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(match)
    reversed_digits = F.transform(
        F.split(F.reverse(digits), ""), lambda digit: digit.cast("int")
    )
    weighted = F.transform(
        reversed_digits, lambda digit, index: digit * (1 + index % 2)
    )
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, value: acc + value - 9 * (value > 9).cast("int")
    )
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN's mod-97 checksum.

    After moving the first four characters to the end and mapping letters to numbers (A = 10),
    the remainder modulo 97 must be 1.
    """
    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def is_ip_address(match: Column) -> Column:
    """Check that every octet is an integer no greater than 255."""
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits, including the country code."""
    return F.length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject US SSNs with an area, group or serial number that is never assigned."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")
