"""Normalization of passports, phones and names, and surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    replace,
    sha2,
    to_json,
)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def passport_key(passport: Column | str) -> Column:
    """Remove ASCII spaces from a passport number, returning null if the result is empty."""
    return empty_as_null(replace(passport, lit(" "), lit("")))


def phone_key(phone: Column | str) -> Column:
    """Return the ASCII digits of a phone number, or null if it has none."""
    return empty_as_null(regexp_replace(phone, "[^0-9]", ""))


def full_name() -> Column:
    """Join last name, first name and patronymic with spaces, keeping separators for nulls."""
    name_cols = ("last_name", "first_name", "patronymic")
    return concat_ws(" ", *[coalesce(name, lit("")) for name in name_cols])


def surrogate_key(*columns: str) -> Column:
    """Hash the columns into a deterministic key that distinguishes null from an empty string."""
    return sha2(to_json(array(*[col(name).cast("string") for name in columns])), 256)
