"""Labels, lookups and display formats as column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcare.functions.rules import col_of
from fleetcare.schema import (CONDITION_OUTCOMES, DUE_SOON_DAYS, HEALTH_BY_STATUS, ROLE_LABELS,
                              TYPE_LABELS, UNKNOWN_CONDITION_OUTCOME)
from fleetcare.session import Clock


def lookup(c: str | Column, mapping: Mapping[str, object], default: object = None) -> Column:
    """Exact-match lookup of a column in a small literal mapping (a CASE expression)."""
    c = col_of(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == key, F.lit(value)) if expr is None
                else expr.when(c == key, F.lit(value)))
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


def condition_outcome(condition: str | Column, part: int) -> Column:
    """One field of a condition's outcome: 0 risk, 1 risk label, 2 equipment status,
    3 recommendation, 4 report action.  Unknown conditions get the fallback outcome."""
    mapping = {name: values[part] for name, values in CONDITION_OUTCOMES.items()}
    return lookup(condition, mapping, UNKNOWN_CONDITION_OUTCOME[part])


def risk_for(condition) -> Column:
    return condition_outcome(condition, 0)


def risk_label_for(condition) -> Column:
    return condition_outcome(condition, 1)


def status_for(condition) -> Column:
    return condition_outcome(condition, 2)


def recommendation_for(condition) -> Column:
    return condition_outcome(condition, 3)


def action_for(condition) -> Column:
    return condition_outcome(condition, 4)


def health_label(status: str | Column) -> Column:
    """Health word of a stored equipment status; unknown statuses read as Healthy."""
    return lookup(status, HEALTH_BY_STATUS, "Healthy")


def role_label(role: str | Column) -> Column:
    """Display name of a role; other roles show as stored."""
    return lookup(role, ROLE_LABELS, col_of(role))


def type_label(equipment_type: str | Column) -> Column:
    """Display name of an equipment type; other types show as stored."""
    return lookup(equipment_type, TYPE_LABELS, col_of(equipment_type))


def hours_label(hours: str | Column) -> Column:
    """Hours with thousands separators and at most one decimal; NULL reads as 0 (12,345.6)."""
    return F.call_function("format_number", F.round(F.coalesce(col_of(hours), F.lit(0.0)), 1),
                           F.lit("#,##0.#"))


def day_and_month(day: str | Column) -> tuple[Column, Column]:
    """Two-digit day and upper-case month of a date ('05', 'SEP'); a dash and '' for NULL."""
    d = col_of(day)
    return (F.coalesce(F.date_format(d, "dd"), F.lit("—")),
            F.coalesce(F.upper(F.date_format(d, "MMM")), F.lit("")))


def display_status(status: str | Column, scheduled_date: str | Column, clock: Clock,
                   due_soon_days: int = DUE_SOON_DAYS) -> Column:
    """Completed, Overdue, Due Soon or Scheduled; the first rule that holds wins.

    A job without a date is Scheduled; in_progress jobs are judged like scheduled ones.
    """
    status, sched = col_of(status), col_of(scheduled_date)
    return (F.when(status == "completed", "Completed")
            .when(sched < clock.today_col(), "Overdue")
            .when(sched <= clock.days_ahead(due_soon_days), "Due Soon")
            .otherwise("Scheduled"))


def record_code(prefix: str | Column, record_id: str | Column) -> Column:
    """Prefix then the id padded with zeros to at least three digits (PR005, PR1234)."""
    prefix = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.format_string("%s%03d", prefix, col_of(record_id))


def percent_half_up(fraction: str | Column) -> Column:
    """fraction x 100 rounded to a whole number, halves up (0.625 gives 63)."""
    return F.floor(col_of(fraction) * 100 + 0.5)


def percent_half_even(fraction: str | Column) -> Column:
    """fraction x 100 rounded to a whole number, halves to even (0.625 gives 62)."""
    return F.rint(col_of(fraction) * 100)


def initials(name: str | Column) -> Column:
    """Upper-cased first letters of the first two words; '?' for NULL or empty names."""
    name = col_of(name)
    words = F.filter(F.split(name, r"(?U)\s+"), lambda w: w != "")
    letters = F.transform(F.slice(words, 1, 2), lambda w: F.upper(F.substring(w, 1, 1)))
    return F.when(name.isNull() | (name == ""), F.lit("?")).otherwise(F.array_join(letters, ""))


def date_label(ts: str | Column) -> Column:
    """'05 Sep 2024'; a dash for NULL."""
    return F.coalesce(F.date_format(col_of(ts), "dd MMM yyyy"), F.lit("—"))


def time_label(ts: str | Column) -> Column:
    """'12:07 AM'; empty for NULL."""
    return F.coalesce(F.date_format(col_of(ts), "hh:mm a"), F.lit(""))
