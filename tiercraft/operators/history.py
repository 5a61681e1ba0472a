"""One history table from successive snapshots of a keyed table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unbroken_runs(snapshots: DataFrame, key: str, run_dates: Sequence[dt.date]) -> DataFrame:
    """``key, valid_from, valid_to`` and the other columns, one row per stretch without a change.

    ``snapshots`` holds the rows of every date in ``run_dates`` (oldest first) with
    their ``run_date``, each key once a date.  A stretch ends when the key is absent
    or any column differs, null being equal to null.  ``valid_to`` is the date on
    which it had ended, null if it lasts.
    """
    others = [c for c in snapshots.columns if c not in (key, "run_date")]
    dates = F.array(*[F.lit(d) for d in run_dates])
    numbered = snapshots.select(
        key, F.array_position(dates, F.col("run_date")).alias("n"), F.struct(*others).alias("row"))
    by_key = Window.partitionBy(key).orderBy("n")
    goes_on = (F.lag("n").over(by_key) == F.col("n") - 1) & F.lag("row").over(by_key).eqNullSafe(F.col("row"))
    started = numbered.withColumn("start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("n")))
    stretches = started.withColumn("start", F.max("start").over(by_key)).groupBy(key, "start").agg(
        F.max("n").alias("end"), F.first("row").alias("row"))
    return stretches.select(
        key, F.get(dates, F.col("start") - 1).alias("valid_from"), F.get(dates, F.col("end")).alias("valid_to"), "row.*")
