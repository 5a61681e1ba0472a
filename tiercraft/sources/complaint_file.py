"""Scanner of the complaint flat file (tab-separated, no header).

Each landed line is one record.  A line splits on tabs; a field that starts
with a double quote is quoted: it runs to the next lone quote, may contain
tabs, and ``""`` inside it stands for one quote.  Quotes elsewhere are
literal.  The first record of a file fixes the width of that file.

Skipped records:

* blank lines;
* records wider than the file's first record (``too_wide``);
* records whose closing quote is followed by anything but a tab or the line
  end, or whose quote never closes (``bad_quote``).

Shorter records are kept; their missing fields read as null downstream.

Tokenising is done with Java regular expressions inside Spark, so the scan
stays in the JVM.  Lines without a quoted field (nearly all) take the cheap
``split`` path.  Every pattern uses possessive quantifiers so matching stays
linear on long summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.contracts import COMPLAINT_FIELD_POSITIONS
from tiercraft.functions.cleaning import null_tokens, unquote_field
from tiercraft.session import store_table

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^\t"][^\t]*+|)'
# A well-formed line: fields separated by tabs, quoted ones closed properly.
_WELL_FORMED = rf"^{_FIELD}(?:\t{_FIELD})*+$"
# A line with at least one field starting with a quote.
_HAS_QUOTED = r'(?:^|\t)"'
# One field of a well-formed line, matched after a leading tab.
_FIELD_TOKEN = rf"\t({_QUOTED}(?=\t|$)|[^\t]*+)"
# One field of any line, reading a broken quote as running on to the next
# tab after it closes, or to the line end when it never closes.
_LOOSE_TOKEN = r'\t(?:"(?:[^"]++|"")*+"?[^\t]*+|[^\t]*+)'


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Add ``blank``, ``well_formed``, ``n_fields`` and ``fields`` to raw lines.

    ``fields`` is null for a line with broken quoting.
    """
    line = F.col("line")
    tabbed = F.concat(F.lit("\t"), line)
    # A plain byte search first: most lines hold no quote at all.
    quoted = F.when(F.instr(line, '"') > 0, line.rlike(_HAS_QUOTED)).otherwise(F.lit(False))
    well_formed = ~quoted | line.rlike(_WELL_FORMED)
    n_fields = F.when(
        quoted, F.size(F.regexp_extract_all(tabbed, F.lit(_LOOSE_TOKEN), 0))
    ).otherwise(F.size(F.split(line, "\t", -1)))
    fields = F.when(~quoted, F.split(line, "\t", -1)).when(
        well_formed,
        F.transform(F.regexp_extract_all(tabbed, F.lit(_FIELD_TOKEN), 1), unquote_field),
    )
    return lines.select(
        "*",
        (line == "").alias("blank"),
        well_formed.alias("well_formed"),
        n_fields.alias("n_fields"),
        fields.alias("fields"),
    )


def file_widths(lines: DataFrame) -> DataFrame:
    """``src_file`` and ``width``: the field count of each file's first record.

    Nearly always that is line 1, which a pushed-down filter reads alone.  Only
    files without a record there are searched for their first one.  The small
    tables on the way are stored, so that no join shuffles the lines.
    """
    def widths(some: DataFrame) -> DataFrame:
        records = tokenize_lines(some).where(~F.col("blank"))
        return records.groupBy("src_file").agg(F.min_by("n_fields", "line_no").alias("width"))

    first = store_table(widths(lines.where(F.col("line_no") == 1)), "file-widths")
    late = store_table(lines.select("src_file").distinct().join(first, "src_file", "left_anti"), "late-records")
    if late.isEmpty():
        return first
    return first.unionByName(store_table(widths(lines.join(late, "src_file", "left_semi")), "file-widths"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tokenize and label every line ``blank``, ``too_wide``, ``bad_quote`` or ``kept``."""
    t = tokenize_lines(lines).join(file_widths(lines), "src_file", "left")
    status = (
        F.when(F.col("blank"), "blank")
        .when(F.col("n_fields") > F.col("width"), "too_wide")
        .when(~F.col("well_formed"), "bad_quote")
        .otherwise("kept")
    )
    return t.withColumn("status", status)


def scan_records(lines: DataFrame) -> DataFrame:
    """Kept records as field lists: ``src_file, line_no, run_date, fields``."""
    return (
        classify_lines(lines)
        .where(F.col("status") == "kept")
        .select("src_file", "line_no", "run_date", "fields")
    )


def malformed_counts(lines: DataFrame) -> DataFrame:
    """Per file: all lines, blank, too wide, bad quote, short and kept records."""
    c = classify_lines(lines)
    status = F.col("status")

    def n(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    return c.groupBy("src_file", "run_date").agg(
        F.count(F.lit(1)).alias("lines"),
        n(status == "blank").alias("blank"),
        n(status == "too_wide").alias("too_wide"),
        n(status == "bad_quote").alias("bad_quote"),
        n((status == "kept") & (F.col("n_fields") < F.col("width"))).alias("short"),
        n(status == "kept").alias("kept"),
    )


def project_fields(records: DataFrame) -> DataFrame:
    """Name fields by position into the twelve silver columns, as raw text."""
    named = [
        F.get(F.col("fields"), pos).alias(name)
        for name, pos in COMPLAINT_FIELD_POSITIONS.items()
    ]
    return records.select("src_file", "line_no", *named)


def apply_null_tokens(fields: DataFrame, columns: list[str]) -> DataFrame:
    """Turn null-like tokens into null in the given text columns."""
    return fields.withColumns({c: null_tokens(c) for c in columns})
