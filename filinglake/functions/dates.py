"""Date expressions that do not depend on the session's time zone or parser settings."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.columns import ColumnOrExpr, to_column

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DAYS_PER_YEAR = 365
SECONDS_PER_DAY = 86_400


def parse_date(text: ColumnOrExpr) -> Column:
    """Parse a date like ``2024-02-05`` or ``2024-2-5``. Return null for other formats and invalid dates."""
    text = to_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_dates(**date_strings: ColumnOrExpr) -> Column:
    """Parse each keyword argument into a date column, in one generator so downstream filters do not reparse them."""
    return F.inline(
        F.array(
            F.struct(
                *(parse_date(text).alias(name) for name, text in date_strings.items())
            )
        )
    )


def within_lookback(
    date_col: ColumnOrExpr, as_of: date, years_back: int | Column
) -> Column:
    """Check whether ``date_col`` is strictly after ``as_of`` minus ``years_back`` 365-day years. Future dates pass."""
    return (
        F.datediff(F.lit(as_of), to_column(date_col))
        < F.lit(years_back).cast("bigint") * DAYS_PER_YEAR
    )


def utc_date(instant: ColumnOrExpr) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(to_column(instant)) / SECONDS_PER_DAY).cast("int")
    )
