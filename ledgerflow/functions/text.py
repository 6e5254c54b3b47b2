"""String cleaning expressions shared by the staging jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted e-mail shape. The value must match as a whole, untrimmed; ``\z``
# anchors at the very end so a trailing newline fails (Java's ``$`` would
# accept one).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Characters kept in a phone number.
PHONE_DROP_PATTERN = r"[^0-9+]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Code normalisation: trim spaces, then upper-case (full case mapping)."""
    return F.upper(F.trim(_col(c)))


def clean_email(c: Column | str) -> Column:
    """Lower-cased, trimmed e-mail when the raw value is well formed, else NULL."""
    raw = _col(c)
    return F.when(raw.rlike(EMAIL_PATTERN), F.lower(F.trim(raw)))


def phone_digits(c: Column | str) -> Column:
    """Keep only digits and '+'."""
    return F.regexp_replace(_col(c), PHONE_DROP_PATTERN, "")


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (space, tab, newline)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
