"""Parse calendar dates from date labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillgate.functions.values import ColumnOrName, column

# Spark's cast alone would also accept '2024', '2024-3-5' and the year 0000.
_STARTS_WITH_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def calendar_day(label: ColumnOrName) -> Column:
    """Parse the first ten characters of a label as a yyyy-MM-dd date, or return null if invalid."""
    label = column(label)
    return F.when(
        label.rlike(_STARTS_WITH_ISO_DAY), F.substring(label, 1, 10).try_cast("date")
    )
