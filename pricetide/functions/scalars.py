"""Column-level helpers shared by every job.

All of them are built from Spark SQL expressions, so they stay inside
whole-stage code generation, and all are ANSI-safe: bad input yields NULL
(or a reason column), never a failed task.  None depends on the session
time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# A plain decimal number: optional sign, digits, optionally a point and more digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# ISO-8601 calendar date, optionally followed by a time and a UTC offset or Z.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)

# Spanish month names, January to December.
SPANISH_MONTHS = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]

# Report-date pattern of a bulletin: day, a word, four-digit year, joined by ' de '.
# The word class mirrors Python's Unicode \w.
SPANISH_DATE = r"([0-9]{1,2}) de ([\p{L}\p{N}_]+) de ([0-9]{4})"

# First and last millisecond of the years that timestamps are defined for, 0001 and 9999.
EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
# Largest absolute value a decimal(10,2) column holds is below this bound.
MONEY_LIMIT = 100_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp (an instant, independent of the session zone); NULL outside years 1 to 9999."""
    return F.when(col_(c).between(*EPOCH_MS_RANGE), F.timestamp_millis(col_(c)))


def hour_start(ts: Column | str, hours: int = 1) -> Column:
    """Start of the UTC hour (or ``hours``-hour span since the epoch) holding ``ts``."""
    micros = F.unix_micros(col_(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR * hours)))


def is_plain_decimal(text: Column | str) -> Column:
    return col_(text).rlike(PLAIN_DECIMAL)


def decimal_text_to_double(text: Column | str) -> Column:
    """Decimal text to double; any text that is not a plain decimal number gives NULL."""
    t = col_(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def round_money(text: Column | str) -> Column:
    """Plain decimal text rounded half away from zero to 2 places, exactly (no binary detour).

    Returns decimal(38,2); NULL when the text is not a plain decimal number or
    has more integer digits than a decimal can hold.
    """
    t = col_(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(38,2)"))


def money_overflows(rounded: Column | str) -> Column:
    """True when a rounded amount does not fit decimal(10,2)."""
    return F.abs(col_(rounded)) >= F.lit(MONEY_LIMIT)


def to_money(rounded: Column | str) -> Column:
    """A rounded amount as decimal(10,2); NULL when it overflows."""
    r = col_(rounded)
    return F.when(~money_overflows(r), r.try_cast("decimal(10,2)"))


def is_iso_date_time(text: Column | str) -> Column:
    t = col_(text)
    return t.rlike(ISO_DATE_TIME) & t.try_cast("timestamp_ntz").isNotNull()


def written_date(text: Column | str) -> Column:
    """The calendar date as written in an ISO date or date-time text, whatever its offset.

    ``2024-03-01T22:00:00-05:00`` gives 1 March, not the UTC date.  Invalid text gives NULL.
    """
    t = col_(text)
    return F.when(is_iso_date_time(t), F.to_date(t.try_cast("timestamp_ntz")))


def strip_footnote(c: Column | str) -> Column:
    """Remove any trailing run of spaces and asterisks; leading ones stay."""
    return F.regexp_replace(col_(c), r"[ *]+\z", "")


def strip_repeat_suffix(c: Column | str) -> Column:
    """Remove a final ``.1`` (the variation column of a city) to give the city name."""
    return F.regexp_replace(col_(c), r"\.1\z", "")


def month_lookup() -> Column:
    """Map from lower-case Spanish month name to its number."""
    pairs = []
    for i, name in enumerate(SPANISH_MONTHS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def parse_spanish_date(text: Column | str) -> tuple[Column, Column]:
    """Find ``D de <month> de YYYY`` and return (report_date, problem).

    ``problem`` is ``no_match``, ``unknown_month`` or ``bad_day``; NULL when the
    date is valid.  The month is matched in any case, `` de `` only in lower case.
    """
    t = col_(text)
    matched = F.coalesce(t.rlike(SPANISH_DATE), F.lit(False))
    day = F.regexp_extract(t, SPANISH_DATE, 1)
    month_name = F.lower(F.regexp_extract(t, SPANISH_DATE, 2))
    year = F.regexp_extract(t, SPANISH_DATE, 3)
    month = F.try_element_at(month_lookup(), month_name)
    iso = F.format_string("%s-%02d-%02d", year, month, day.cast("int"))
    date = F.try_to_date(iso, "yyyy-MM-dd")
    problem = (
        F.when(~matched, F.lit("no_match"))
        .when(month.isNull(), F.lit("unknown_month"))
        .when(date.isNull(), F.lit("bad_day"))
    )
    return F.when(problem.isNull(), date), problem


def audit_time(now: dt.datetime | None = None) -> Column:
    """The run's timestamp: a fixed literal when given, else the query's current time."""
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def trend_meaning(prediction: Column | str) -> Column:
    """1 means the next close is expected higher; anything else lower or equal."""
    p = col_(prediction)
    return F.when(p.isNull(), F.lit(None)).when(p == 1, F.lit("Trend Up")).otherwise(F.lit("Trend Down"))


def nan_to_null(c: Column | str) -> Column:
    v = col_(c)
    return F.when(~F.isnan(v), v)


def is_missing(c: Column | str) -> Column:
    """NULL or NaN."""
    v = col_(c)
    return v.isNull() | F.isnan(v)
