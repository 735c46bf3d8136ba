"""Validation rules as column expressions.

Each rule returns the error message of its first failing check (NULL when the value
passes) and, where it types the value, the typed value.  A validator combines rules with
`first_error`, so a row carries the message of the first failing check in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII controls 9-13 and 28-31, space,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# A decimal or exponent number, optionally signed, with white space around it.  Runs never give
# back what they matched, so long digit strings take linear time.
_NUMBER = (f"^[{WHITE_SPACE}]*+" r"([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
           f"[{WHITE_SPACE}]*+$")
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding Unicode white space (plain trim only removes spaces)."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def is_blank(c: str | Column) -> Column:
    """NULL or the empty string."""
    c = col_of(c)
    return c.isNull() | (c == "")


def fmt_bound(value: float) -> str:
    """Format a bound the way messages print it (1000000 prints as 1e+06)."""
    return format(value, "g")


def first_error(*checks: Column) -> Column:
    """The message of the first check that fails; NULL when all pass."""
    return F.coalesce(*checks, F.lit(None).cast("string"))


def fail_when(condition: Column, message: str | Column) -> Column:
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, msg)


def parse_number(raw: str | Column) -> Column:
    """The value as a double when it is a trimmed finite decimal or exponent number, else NULL.

    Each step names the one before it only once, as Spark would work out every mention anew.
    """
    value = F.regexp_extract(col_of(raw), _NUMBER, 1).try_cast("double")
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def number_rule(raw: str | Column, label: str, minimum: float | None = None,
                maximum: float | None = None, required: bool = True,
                parsed: str | Column | None = None) -> Column:
    """Message of the number rule: required, a finite number, then inclusive bounds.

    `parsed` may name a column already holding parse_number(raw), so the parse runs once.
    """
    raw = col_of(raw)
    value = parse_number(raw) if parsed is None else col_of(parsed)
    checks = []
    if required:
        checks.append(fail_when(is_blank(raw), f"{label} is required"))
    not_blank = ~is_blank(raw)
    checks.append(fail_when(not_blank & value.isNull(), f"{label} must be a number"))
    if minimum is not None:
        checks.append(fail_when(not_blank & (value < minimum),
                                f"{label} must be at least {fmt_bound(minimum)}"))
    if maximum is not None:
        checks.append(fail_when(not_blank & (value > maximum),
                                f"{label} must be at most {fmt_bound(maximum)}"))
    return first_error(*checks)


def text_value(raw: str | Column) -> Column:
    """The stored form of a text value: stripped, with blank as NULL."""
    stripped = strip_ws(raw)
    return F.when(stripped != "", stripped)


def text_rule(raw: str | Column, label: str, max_len: int, required: bool = True,
              is_text: Column | None = None) -> Column:
    """Message of the text rule: stripped value required (if so), text, at most `max_len` characters.

    `is_text` marks values that arrived as JSON strings; a non-empty value of another JSON
    type is not text.  Empty non-strings (0, false, null) count as blank.
    """
    stripped = strip_ws(raw)
    blank = stripped.isNull() | (stripped == "")
    checks = []
    if is_text is not None:
        falsy = col_of(raw).isin("0", "0.0", "false", "[]", "{}")
        blank = blank | (~is_text & falsy)
    if required:
        checks.append(fail_when(blank, f"{label} is required"))
    if is_text is not None:
        checks.append(fail_when(~blank & ~is_text, f"{label} must be text"))
    checks.append(fail_when(~blank & (F.length(stripped) > max_len),
                            f"{label} must be at most {max_len} characters"))
    return first_error(*checks)


def parse_date(raw: str | Column) -> Column:
    """The date in the first ten characters when they form a real YYYY-MM-DD date, else NULL."""
    head = F.substring(col_of(raw), 1, 10)
    return F.when(head.rlike(_ISO_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def date_rule(raw: str | Column, label: str) -> Column:
    """Message of the date rule; NULL input fails as well."""
    return fail_when(parse_date(raw).isNull(), f"{label} must be a date in YYYY-MM-DD format")


def choice_rule(value: str | Column, allowed: Sequence[str], label: str, colon: bool = True) -> Column:
    """Message of a case-sensitive membership check (NULL is not a member)."""
    sep = ": " if colon else " "
    value = col_of(value)
    return fail_when(value.isNull() | ~value.isin(*allowed),
                     f"{label} must be one of{sep}{', '.join(allowed)}")


def whole_id(raw: str | Column, parsed: str | Column | None = None) -> Column:
    """A trimmed numeric id as BIGINT when it is a whole number ('4.0' names 4), else NULL.

    `parsed` may name a column already holding parse_number(raw), so the parse runs once.
    """
    value = parse_number(raw) if parsed is None else col_of(parsed)
    return F.when((value == F.floor(value)) & (F.abs(value) < 9.0e18), value.try_cast("long"))
