"""Row-level business rules for customer fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    translate,
    when,
)

# Valid email address format. Note that "$" allows one trailing line terminator.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# Valid account statuses, and the fallback for any other value.
KNOWN_STATUSES = ("active", "inactive", "pending")
UNKNOWN_STATUS = "unknown"

# Exclusive lower bound of each customer value segment, and the default segment.
SEGMENT_THRESHOLDS = {"high_value": 1000, "medium_value": 500}
LOWEST_SEGMENT = "low_value"


def validate_email(email: Column) -> Column:
    """Return the email address unchanged if it is well-formed, otherwise null."""
    return when(email.rlike(EMAIL_PATTERN), email)


def normalize_phone(phone: Column) -> Column:
    """Keep only ASCII digits so that differently formatted numbers compare equal."""
    return regexp_replace(phone, r"\D+", "")


def normalize_status(
    status: Column,
    allowed: Sequence[str] = KNOWN_STATUSES,
    default: str = UNKNOWN_STATUS,
) -> Column:
    """Replace null statuses and those without an exact match in ``allowed`` with ``default``."""
    return when(status.isin(*allowed), status).otherwise(default)


def discounted_value(value: Column, discount: Column) -> Column:
    """Apply a discount, given as a fraction, to ``value``."""
    return value * (1 - discount)


def value_segment(
    value: Column,
    floors: Mapping[str, float] = SEGMENT_THRESHOLDS,
    lowest: str = LOWEST_SEGMENT,
) -> Column:
    """Return the highest segment whose threshold ``value`` exceeds. Null maps to ``lowest``, NaN to the highest."""
    segments_desc = sorted(floors, key=floors.get, reverse=True)
    return coalesce(
        *(when(value > floors[name], name) for name in segments_desc), lit(lowest)
    )


def display_name(name: Column, customer_id: Column) -> Column:
    """Format as ``<name> (ID: <id>)`` to disambiguate duplicate names. Return null if the name is null."""
    return concat(name, lit(" (ID: "), customer_id.cast("string"), lit(")"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only; plain ``lower`` would also merge distinct non-ASCII letters."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
