"""Time-based train/holdout split, so that models are evaluated on unseen dates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_holdout_start(events: DataFrame, days: int = 7) -> date:
    """Return the start date of the last `days` calendar days of events. Models train only on earlier data."""
    max_date = events.agg(F.max("event_date")).first()[0]
    return date.max if max_date is None else max_date - timedelta(days=days - 1)
