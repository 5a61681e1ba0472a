"""Fixed splits and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(key: Column, folds: int) -> Column:
    """crc32 of the id's text, modulo ``folds``; null for a null id."""
    return F.crc32(key.cast("string")) % folds


def bounded(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows if there are at most ``most``, else about that many, drawn by a hash of ``key``."""
    count = rows.count()
    return rows if count <= most else rows.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(count)) < most)
