"""Normalization of names, emails and phone numbers. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName
from tidyreel.functions.text import (
    blank_to_null,
    extract_digits,
    trim_and_lower,
    null_unless_matches,
    title_case,
)

EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"


def clean_name(text: ColumnOrName) -> Column:
    """Trim and title-case a name, returning null if it is blank."""
    return title_case(blank_to_null(text))


def clean_email(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address, returning null if it is malformed."""
    return null_unless_matches(trim_and_lower(text), EMAIL_PATTERN)


def clean_phone(
    text: ColumnOrName, calling_code: str = "90", length: int = 10
) -> Column:
    """Normalize a phone number to ``+``, the calling code and ``length`` national digits.

    Punctuation is ignored. The national number may be prefixed with ``0`` or the calling code.
    """
    national_number = F.regexp_extract(
        extract_digits(text), rf"\A(?:{calling_code}|0)?([0-9]{{{length}}})\z", 1
    )
    return F.concat(F.lit(f"+{calling_code}"), F.nullif(national_number, F.lit("")))


def full_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, skipping nulls."""
    return F.concat_ws(" ", first_name, last_name)
