"""Sale timestamp parsing. Spark's parsers accept more shapes than the exports
allow, so the accepted shapes are pinned with a pattern first and invalid
calendar values become NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm' with optional ':ss'.
_SALE_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d)(?::([0-5]\d))?\z"
# Only 'yyyy-MM-dd HH:mm:ss'.
_STRICT_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)\z"


def _parse(text: Column, pattern: str) -> Column:
    """Once ``pattern`` has checked the shape, the fields sit at fixed positions:
    yyyy-MM-dd HH:mm[:ss]."""
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    seconds = F.when(F.length(text) == 19, part(18, 2)).otherwise(F.lit(0))
    built = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                     seconds.cast("decimal(8,6)"))
    return F.when(text.rlike(pattern), built)


def sale_timestamp(date: Column, time: Column) -> Column:
    """Date, a space and time, as 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd HH:mm'; else NULL."""
    return _parse(F.concat(date, F.lit(" "), time), _SALE_TS)


def strict_sale_timestamp(date: Column, time: Column) -> Column:
    """Date, a space and time, only in the exact shape 'yyyy-MM-dd HH:mm:ss'; else NULL."""
    return _parse(F.concat(date, F.lit(" "), time), _STRICT_TS)


def iso_date(text: Column) -> Column:
    """A 'yyyy-MM-dd' text as a date; other shapes and impossible dates give NULL."""
    pattern = r"^\d{4}-\d{2}-\d{2}\z"
    built = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))
    return F.when(text.rlike(pattern), F.to_date(built))


def clock_hour(ts: Column) -> Column:
    """The start of a timestamp's hour, whatever the session's time zone."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero.cast("decimal(8,6)"))


# 'yyyy-MM-dd', with or without midnight after it; or 'M/d/yyyy' with one or two digits for month and day.
_DAY_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?: 00:00:00)?\z"
_DAY_US = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"


def sale_day(text: Column) -> Column:
    """The day that a till's date text names in any of the shapes the tills write; else NULL."""
    def day(pattern: str, year: int, month: int, day_: int) -> Column:
        parts = [F.regexp_extract(text, pattern, i).cast("int") for i in (year, month, day_)]
        zero = F.lit(0)
        return F.to_date(F.try_make_timestamp_ntz(*parts, zero, zero, zero.cast("decimal(8,6)")))

    return F.when(text.rlike(_DAY_ISO), day(_DAY_ISO, 1, 2, 3)).when(text.rlike(_DAY_US), day(_DAY_US, 3, 1, 2))
