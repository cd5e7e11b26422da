"""Calendar features for timestamps without a time zone. All return null for null input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three months each, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")
# Six hours each, starting at midnight.
DAY_PERIODS = ("Early Morning", "Morning", "Afternoon", "Night")


def season(time: Column) -> Column:
    """Return the meteorological season in the northern hemisphere."""
    return _label_at(SEASONS, F.month(time) % 12 / 3)


def day_period(time: Column) -> Column:
    """Return the label of the six-hour period of the day."""
    return _label_at(DAY_PERIODS, F.hour(time) / 6)


def day_key(time: Column) -> Column:
    """Format as `yyyy-MM-dd`. Unlike `date_format`, this ignores the session time zone."""
    return time.cast("date").cast("string")


def month_key(time: Column) -> Column:
    """Format as `yyyy-MM`."""
    return F.substring_index(day_key(time), "-", 2)


def weekday_sine(day_of_week: Column) -> Column:
    """Sine-encode a weekday (Monday = 0) after renumbering it from Sunday = 1 to Saturday = 7."""
    return F.sin(2 * math.pi * ((day_of_week + 1) % 7 + 1) / 7)


def _label_at(labels: tuple[str, ...], index: Column) -> Column:
    return F.get(F.lit(list(labels)), index.cast("int"))
