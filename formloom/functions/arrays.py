"""Array column operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_difference(base: Column | str, other: Column | str) -> Column:
    """Items of ``other`` that do not occur in ``base``, in order, repeats kept.

    Items compare by value and NULL-safely.  Unlike ``array_except`` this keeps duplicates.
    """
    base = F.col(base) if isinstance(base, str) else base
    other = F.col(other) if isinstance(other, str) else other
    return F.filter(other, lambda e: ~F.exists(base, lambda x: x.eqNullSafe(e)))


def literal_list_split(value_text: Column | str) -> Column:
    """Split list text the literal way: drop '[', ']' and spaces, then split on ','.

    Empty pieces and repeats stay, so '[]' gives one empty string and quotes are kept.
    """
    t = F.col(value_text) if isinstance(value_text, str) else value_text
    return F.split(F.regexp_replace(t, r"[\[\] ]", ""), ",", -1)
