"""Date, age and display functions used by the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants accepted from upstream: 'T' with a trailing Z and 0-9
# fraction digits, or a space-separated 'YYYY-MM-DD HH:MM:SS' (UTC).
ISO_INSTANT = (
    r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z"
    r"| \d{2}:\d{2}:\d{2}(\.\d{1,9})?)$"
)

# Reporting age bands as (label, lowest age, highest age), inclusive.
AGE_BANDS: list[tuple[str, int, int]] = (
    [("Under 21", 0, 20)]
    + [(f"{low}-{low + 4}", low, low + 4) for low in range(21, 70, 5)]
    + [("Over 70", 71, 200)]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """UTC instant from an ISO-8601 string, truncated to microseconds; else null."""
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def birth_date(text: Column | str) -> Column:
    """Calendar date in the first ten characters; impossible dates give null."""
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def age_at_event(birth: Column | str, event: Column | str) -> Column:
    """Calendar-year boundaries crossed between birth and event.

    Born 2000-12-31, the age on 2021-01-01 is 21: the difference of the years,
    not the number of completed years.
    """
    return (F.year(_col(event)) - F.year(_col(birth))).cast("int")


def completed_years(birth: Column | str, event: Column | str) -> Column:
    """Whole years lived at the event date (the usual meaning of age)."""
    return F.floor(F.months_between(F.to_date(_col(event)), _col(birth)) / 12).cast("int")


def age_band(age: Column | str) -> Column:
    """Reporting band label for an age; null outside every band."""
    age = _col(age)
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def fractional_age(birth: Column | str, as_of: Column | str) -> Column:
    """Age in fractional years: months between the dates, over twelve."""
    return F.months_between(_col(as_of), _col(birth), roundOff=False) / F.lit(12.0)


def format_event_time(ts: Column | str) -> Column:
    """'dd-MM-yyyy   HH:mm' in the session time zone (UTC); seconds dropped."""
    return F.date_format(_col(ts), "dd-MM-yyyy   HH:mm")
