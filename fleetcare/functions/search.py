"""Free-text search over several fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcare.functions.rules import col_of, strip_ws


def matches_text(text: str | None, fields: Sequence[str | Column]) -> Column:
    """True when the lower-cased, stripped text is empty or any field contains it.

    Fields are lower-cased with NULL read as the empty string; matching is literal.
    """
    needle = F.lower(strip_ws(F.lit(text if text is not None else "")))
    hits = [F.lower(F.coalesce(col_of(f), F.lit(""))).contains(needle) for f in fields]
    any_hit = hits[0]
    for hit in hits[1:]:
        any_hit = any_hit | hit
    return (needle == "") | any_hit


def contains_ignoring_case(c: str | Column, value: str) -> Column:
    return F.lower(F.coalesce(col_of(c), F.lit(""))).contains(value.lower())


def like_ignoring_case(c: str | Column, pattern: str) -> Column:
    """SQL LIKE on lower-cased text: % matches any run of characters, _ any one character."""
    return F.lower(col_of(c)).like(pattern.lower())
