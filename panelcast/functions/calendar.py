"""Calendar helpers: month starts, German month names, labels and cyclic month encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# German month names as they appear in release workbooks, January to December.
GERMAN_MONTHS = [
    "Januar", "Februar", "März", "April", "Mai", "Juni",
    "Juli", "August", "September", "Oktober", "November", "Dezember",
]

# Three-letter month labels, January to December.
ENGLISH_MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
GERMAN_MONTH_ABBR = ["Jan", "Feb", "Mär", "Apr", "Mai", "Jun", "Jul", "Aug", "Sep", "Okt", "Nov", "Dez"]

# sin and cos of 2*pi*m/12 for m = 1..12, computed once in Python so that every engine
# reading these literals sees the same bits.
MONTH_SIN = [math.sin(2 * math.pi * m / 12) for m in range(1, 13)]
MONTH_COS = [math.cos(2 * math.pi * m / 12) for m in range(1, 13)]


def to_period(year: Column, month: Column) -> Column:
    """First day of the month from a year and a month given as number or padded text."""
    m = F.col(month) if isinstance(month, str) else month
    y = F.col(year) if isinstance(year, str) else year
    m_int = m.try_cast("int")
    return F.when(m_int.between(1, 12) & y.isNotNull(), F.make_date(y, m_int, F.lit(1)))


def month_start(d: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(d, "month")


def month_number(name: Column) -> Column:
    """Two-digit month for an exact (trimmed, case-sensitive) German month name, else NULL."""
    mapping = F.create_map(*[x for i, n in enumerate(GERMAN_MONTHS, 1) for x in (F.lit(n), F.lit(f"{i:02d}"))])
    return F.try_element_at(mapping, name)


def month_sin(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in MONTH_SIN]), month.cast("int"))


def month_cos(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in MONTH_COS]), month.cast("int"))


def month_label(d: Column, lang: str = "en") -> Column:
    """'Mar 2026' style label (German abbreviations for lang='de'); NULL dates give 'N/A'."""
    names = ENGLISH_MONTH_ABBR if lang == "en" else GERMAN_MONTH_ABBR
    label = F.concat_ws(" ", F.element_at(F.array(*[F.lit(n) for n in names]), F.month(d)), F.year(d).cast("string"))
    return F.when(d.isNull(), F.lit("N/A")).otherwise(label)


def parse_target_date(text: Column, today: Column | None = None) -> Column:
    """Target timestamps from text: a date ('2026-05-01') or a date with seconds ('2026-05-01 06:00:00').

    A NULL target means ``today`` at midnight (the current date by default); any other text stops
    the query with an error naming the value.
    """
    day = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    stamp = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    parsed = F.when(F.length(text) == 10, day).otherwise(stamp)
    default = (today if today is not None else F.current_date()).cast("timestamp")
    return F.when(text.isNull(), default).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid target date: "), text)).cast("timestamp")
    )
