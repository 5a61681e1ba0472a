"""Reader of fuel-economy CSV files.

Each landed row holds a whole CSV file: a header line, then one line per
vehicle, with ``\\n`` or ``\\r\\n`` line ends and double-quote quoting.  Files
are split into records and fields with Java regular expressions inside
Spark; records are exploded so later steps run row by row in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.functions.cleaning import unquote_field
from tiercraft.functions.naming import alias_name, snake_name

# One non-empty record: unquoted text up to a line end, or quoted sections
# that may hold commas, quotes (doubled) and line breaks.
_RECORD = r'(?:[^"\r\n]++|"(?:[^"]++|"")*+"?)++'
# One field, matched after a leading comma.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def split_fields(record: Column) -> Column:
    """Field texts of one record with quoting removed."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1), unquote_field
    )


def header_fields(body: Column) -> Column:
    """Column names of a whole CSV file as written: the fields of its first line that isn't blank."""
    return split_fields(F.regexp_extract(body, _RECORD, 0))


def scan_records(files: DataFrame) -> DataFrame:
    """One row per record: ``file_name, run_date, rec_no, header, fields``.

    ``rec_no`` is 1 for the first record after the header.  Blank lines give
    no rows.  A record wider than its header stops the job.

    Every record is split once, before the file's records become rows, so
    time and memory grow with the size of the file.
    """
    records = F.regexp_extract_all("body", F.lit(_RECORD), 0)
    split = files.select(
        "file_name", "run_date", header_fields(F.col("body")).alias("header"),
        F.transform(F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0))), split_fields).alias("records"),
    )
    exploded = split.select("file_name", "run_date", "header", F.posexplode("records").alias("pos", "fields"))
    checked = F.when(
        F.size("fields") > F.size("header"),
        F.raise_error(F.concat(F.lit("CSV record wider than its header in "), F.col("file_name"))),
    ).otherwise(F.col("fields"))
    return exploded.select(
        "file_name", "run_date", (F.col("pos") + 1).cast("bigint").alias("rec_no"), "header", checked.alias("fields")
    )


def record_values(records: DataFrame) -> DataFrame:
    """Map each raw header name (as written) to the record's text.

    Missing trailing fields map to null; an empty field maps to ``''``.
    """
    vals = F.map_from_arrays(
        F.col("header"), F.transform("header", lambda h, i: F.get(F.col("fields"), i))
    )
    return records.select("file_name", "run_date", "rec_no", vals.alias("vals"))


def contract_values(records: DataFrame) -> DataFrame:
    """Record values keyed by normalised, aliased names (``fields`` map)."""
    named = F.transform_keys("vals", lambda k, v: alias_name("vehicles", snake_name(k)))
    return record_values(records).select(
        "file_name", "run_date", "rec_no", "vals", named.alias("fields")
    )
