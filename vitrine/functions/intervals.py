"""Parse cleaning intervals and compute due dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.schema import CONSERVATION_INTERVAL, REGULAR_INTERVAL

NEXT_REGULAR = "next_reg_cleaning_on"
NEXT_CONSERVATION = "next_conservation_cleaning_on"

_VALID_INTERVAL_PATTERN = r"\A *[+-]?[0-9]{1,5} *\z"


def interval_days(interval: Column) -> Column:
    """Parse an interval as days. Return null for free text like 'monthly' or over five digits."""
    text = interval.cast("string")
    return F.when(text.rlike(_VALID_INTERVAL_PATTERN), text.try_cast("int"))


def next_cleaning_dates(start_date: Column) -> list[Column]:
    """Return the next regular and conservation cleaning dates, counted from ``start_date``.

    The input must have both interval columns from the dictionary.
    """
    return [
        F.date_add(start_date, interval_days(F.col(REGULAR_INTERVAL))).alias(
            NEXT_REGULAR
        ),
        F.date_add(start_date, interval_days(F.col(CONSERVATION_INTERVAL))).alias(
            NEXT_CONSERVATION
        ),
    ]
