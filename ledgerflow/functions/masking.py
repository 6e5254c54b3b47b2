"""Masking, hashing and surrogate keys as plan-time column choices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constant written over personal fields when they are redacted in place.
MASK_VALUE = "***MASKED***"
# Constant written over loan ids in masked loan reports.
MASKED_LOAN_ID = "LOAN-XXXXX"


def mask_value(c: Column | str, mask: bool, value: str = MASK_VALUE) -> Column:
    """The constant when masking is on (NULLs included), else the column itself."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lit(value) if mask else col


def mask_columns(df: DataFrame, columns: Sequence[str], mask: bool = True, value: str = MASK_VALUE) -> DataFrame:
    """Redact ``columns`` in place, keeping every column's position."""
    targets = set(columns)
    missing = targets - set(df.columns)
    if missing:
        raise ValueError(f"cannot mask unknown columns: {sorted(missing)}")
    return df.select(
        [mask_value(c, mask, value).cast("string").alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def surrogate_key(columns: Sequence[Column | str], separator: str = "") -> Column:
    """Lower-case hex MD5 over the columns cast to string, NULL as empty.

    With the default empty separator keys collide by design when the
    concatenations agree: ('ab', 'c') equals ('a', 'bc').
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.md5(F.concat_ws(separator, *parts))


def identity_hash(columns: Sequence[Column | str]) -> Column:
    """SHA-256 hex of the concatenated values; NULL if any value is NULL."""
    return F.sha2(F.concat(*[F.col(c) if isinstance(c, str) else c for c in columns]), 256)
