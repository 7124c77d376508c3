"""Column expressions that validate candidate identifiers to filter out false positives."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    when,
    zip_with,
)


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    digits = extract_digits(value)
    return length(digits).between(12, 19) & call_function("luhn_check", digits)


def is_iban(value: Column) -> Column:
    """Check for 15 to 34 characters that equal 1 mod 97 with the first four moved to the end."""

    def update_remainder(acc: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (acc * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(rotated).between(15, 34) & (remainder == 1)


def is_routing_number(value: Column) -> Column:
    """Check the ABA checksum: nine digits, weighted 3, 7, 1 in turn, sum to a multiple of ten."""
    weights = lit([3, 7, 1] * 3)
    products = zip_with(
        split(value, ""), weights, lambda digit, w: digit.cast("int") * w
    )
    return aggregate(products, lit(0), lambda total, product: total + product) % 10 == 0


def is_social_security_number(value: Column) -> Column:
    """Reject values with an all-zero part or an area number that is never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def is_ipv4_address(value: Column) -> Column:
    """Check that every octet is at most 255, allowing leading zeros."""
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def is_phone_number(value: Column) -> Column:
    """Check for 9 to 15 digits, including the country code."""
    return length(extract_digits(value)).between(9, 15)
