"""Date parsing, formatting and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MONTH_YEAR = r"\A *(\d{1,2})/(\d{1,2})/(\d{4}) *\z"
_LEADING_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}"
_SATURDAY = 5


def parse_dmy_date(text: Column) -> Column:
    """Parse a day/month/year date with optional padding. Return null for other formats and invalid dates."""
    return F.when(
        text.rlike(_DAY_MONTH_YEAR),
        F.regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1").try_cast("date"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date, or return null if there is none. Any trailing time is ignored."""
    return F.regexp_extract(text, _LEADING_ISO_DATE, 0).try_cast("date")


def day_label(date: Column) -> Column:
    """Format the date as yyyy-MM-dd."""
    return date.cast("string")


def month_label(date: Column) -> Column:
    """Format the date as yyyy-MM."""
    return F.date_format(date, "yyyy-MM")


def year_label(date: Column) -> Column:
    """Format the date as yyyy."""
    return F.date_format(date, "yyyy")


def year_of(date: Column) -> Column:
    """Extract the year as a long to match the published table schemas."""
    return F.year(date).cast("long")


def calendar_parts(date: Column) -> dict[str, Column]:
    """Split a date into ``year``, ``month`` and ``day`` columns."""
    return {
        "year": year_of(date),
        "month": F.month(date).cast("long"),
        "day": F.dayofmonth(date).cast("long"),
    }


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(date) >= _SATURDAY


def month_start(date: Column) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(date, "month")


def month_number(date: Column) -> Column:
    """Return a month index in which consecutive months differ by 1, including across year boundaries."""
    return F.year(date) * 12 + F.month(date)
