"""Carries columns of any name and type through a function over Arrow batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


def keep_columns(docs: DataFrame, keep: list[str], text: str = "text") -> tuple[DataFrame, Kept]:
    """The columns ``keep`` under names of their own, and the text as ``text``.

    So no name of the given table can clash with what a function adds.  To keep
    whole rows, gather them in one column first, with ``struct("*")``.
    """
    names = [f"kept_{i}" for i in range(len(keep))]
    columns = [F.col(f"`{c}`").alias(n) for c, n in zip(keep, names)]
    return docs.select(*columns, F.col(text).alias("text")), Kept(keep, names, [docs.schema[c].dataType for c in keep])


class Kept:
    """What to call the kept columns on the way and in the end."""

    def __init__(self, keep: list[str], names: list[str], types: list[DataType]):
        self._keep, self._names = keep, names
        self._fields = [StructField(n, t) for n, t in zip(names, types)]

    def schema(self, added: str) -> StructType:
        return StructType(self._fields + StructType.fromDDL(added).fields)

    def batch(self, part: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
        """The kept columns of ``part`` with the added ones behind them."""
        columns = {n: part.column(n) for n in self._names} | added
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    def restore(self, df: DataFrame) -> DataFrame:
        """``df`` with the kept columns under their old names."""
        return df.toDF(*self._keep, *df.columns[len(self._keep) :])
