"""Display expressions: model family names, grouped numbers, percentages, dates and Berlin time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model families recognised in library model names, in the order they are tested.
MODEL_FAMILIES = ["StackedEnsemble", "DeepLearning", "XGBoost", "GBM", "DRF", "GLM"]
DISPLAY_ZONE = "Europe/Berlin"


def model_family(name: Column) -> Column:
    """Short display name: 'Unknown' when empty, a known family, or the name cut to 22 characters + '...'."""
    expr = F.when(name.isNull() | (name == ""), F.lit("Unknown"))
    for fam in MODEL_FAMILIES:
        expr = expr.when(name.contains(fam), F.lit(fam))
    return expr.when(F.char_length(name) > 25, F.concat(F.substring(name, 1, 22), F.lit("..."))).otherwise(name)


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x.cast("double"))


def _localise(text: Column, lang: str) -> Column:
    return F.translate(text, ",.", ".,") if lang == "de" else text


def format_count(x: Column, lang: str = "en") -> Column:
    """Whole number, rounded half to even, with thousands grouped ('3,007,203' / '3.007.203')."""
    text = F.format_number(F.bround(x.cast("double"), 0).cast("bigint"), 0)
    return F.when(_missing(x), F.lit("N/A")).otherwise(_localise(text, lang))


def format_decimal(x: Column, lang: str = "en", decimals: int = 2) -> Column:
    """Fixed decimals with grouping; German swaps the separators."""
    text = F.format_number(x.cast("double"), decimals)
    return F.when(_missing(x), F.lit("N/A")).otherwise(_localise(text, lang))


def format_percent(x: Column, lang: str = "en", decimals: int = 2) -> Column:
    """``format_decimal`` followed by '%', without scaling; missing gives a bare 'N/A'."""
    return F.when(_missing(x), F.lit("N/A")).otherwise(F.concat(format_decimal(x, lang, decimals), F.lit("%")))


def format_date(d: Column, lang: str = "en") -> Column:
    """'yyyy-MM-dd' (en) or 'dd.MM.yyyy' (de); missing gives 'N/A'."""
    return F.coalesce(F.date_format(d, "yyyy-MM-dd" if lang == "en" else "dd.MM.yyyy"), F.lit("N/A"))


def to_local_time(ts_utc: Column, zone: str = DISPLAY_ZONE) -> Column:
    """Read a zone-less timestamp as UTC and return the wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc.cast("timestamp_ntz"))
