"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of a string's UTF-8 bytes; NULL for NULL."""
    return F.sha2(F.col(c) if isinstance(c, str) else c, 256)


def concat_key(*parts: Column | str) -> Column:
    """SHA-256 of the parts concatenated with no separator; NULL when any part is NULL."""
    return F.sha2(F.concat(*[F.col(p) if isinstance(p, str) else p for p in parts]), 256)
