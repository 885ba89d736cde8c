"""Time-based train/test split, so that models are evaluated on unseen days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit


def split_latest_days(entries: DataFrame, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, test)``, holding out the last ``days`` days up to the latest ``log_date``."""
    last_training_day = entries.agg(date_sub(F.max("log_date"), days)).first()[0]
    is_training = col("log_date") <= lit(last_training_day)
    return entries.filter(is_training), entries.filter(~is_training)
