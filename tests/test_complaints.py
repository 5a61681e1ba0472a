"""Complaint scanning, cleaning and silver rows against the plain-Python oracle."""

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as B
from tests.conftest import LATEST, PREVIOUS, as_expected, as_rows
from tiercraft.operators.dedup import keep_first
from tiercraft.plans import silver
from tiercraft.sources import complaint_file
from tiercraft.sources.landings import read_landing


def lines(spark, landing, d=None):
    return read_landing(spark, landing, "complaint_lines", d)


@pytest.mark.parametrize("d", [LATEST, PREVIOUS])
def test_scan_records(spark, landing, d):
    got = as_rows(complaint_file.scan_records(lines(spark, landing, d)),
                  ["src_file", "line_no", "run_date", "fields"])
    want = as_expected(B.scan_records(landing, d), ["src_file", "line_no", "run_date", "fields"])
    assert got == want


def test_malformed_counts(spark, landing):
    got = as_rows(complaint_file.malformed_counts(lines(spark, landing)))
    counts = {}
    for r, status, fields, width in B.classify(landing):
        c = counts.setdefault(r["src_file"], dict(src_file=r["src_file"], run_date=r["run_date"], lines=0,
                                                  blank=0, too_wide=0, bad_quote=0, short=0, kept=0))
        c["lines"] += 1
        c[status] += 1
        if status == "kept" and len(fields) < width:
            c["short"] += 1
    cols = ["src_file", "run_date", "lines", "blank", "too_wide", "bad_quote", "short", "kept"]
    assert got == as_expected(counts.values(), cols)
    for row in counts.values():
        assert row["lines"] == row["blank"] + row["too_wide"] + row["bad_quote"] + row["kept"]


def test_every_kind_of_line_occurs(spark, data_root):
    kinds = {s for _, s, _, _ in B.classify(f"{data_root}/sf0.01")}
    assert kinds == {"blank", "too_wide", "bad_quote", "kept"}


def test_tokens_and_typed_columns(spark, landing):
    tokens = silver.complaint_tokens(lines(spark, landing, LATEST))
    cols = ["src_file", "line_no"] + list(B.POSITIONS)
    assert as_rows(tokens, cols) == as_expected(B.complaint_tokens(landing, LATEST), cols)
    typed = silver.type_complaints(tokens)
    want = [dict(B.type_complaint(t), src_file=t["src_file"], line_no=t["line_no"])
            for t in B.complaint_tokens(landing, LATEST)]
    assert as_rows(typed, cols) == as_expected(want, cols)


@pytest.mark.parametrize("d", [LATEST, PREVIOUS])
def test_silver_complaints(spark, landing, d):
    got = silver.silver_frame(spark, landing, "complaints", d)
    want, parsed, entering, dropped = B.silver_complaints(landing, d)
    assert as_rows(got, list(B.POSITIONS)) == as_expected(want, list(B.POSITIONS))
    assert dropped == 0


def test_keep_first_ignores_partitioning(spark, landing):
    tokens = silver.complaint_tokens(lines(spark, landing, LATEST)).select("odi_number", "src_file", "line_no")
    a = as_rows(keep_first(tokens, ["odi_number"], ["src_file", "line_no"]))
    b = as_rows(keep_first(tokens.repartition(7, "line_no").sortWithinPartitions(F.desc("line_no")),
                           ["odi_number"], ["src_file", "line_no"]))
    assert a == b
    assert len(a) == len({r[0] for r in a})


def test_quoted_fields_and_broken_quotes(spark):
    # Made-up lines that exercise quoting; the first line fixes the width at 4.
    data = [
        (1, "a\tb\tc\td"),
        (2, '"x\ty"\t"say ""hi"""\tc\td'),
        (3, '"x" tail\tb\tc\td'),
        (4, '"never closed\tb\tc'),
        (5, ""),
        (6, "a\tb"),
        (7, "a\tb\tc\td\te"),
        (8, 'a"b\tc"\td\te'),
        (9, '\t"q"\t\t'),
        (10, '"\t""\td'),
    ]
    rows = [("f", n, LATEST, line) for n, line in data]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, run_date date, line string")
    got = {r.line_no: (r.status, r.fields) for r in complaint_file.classify_lines(df).collect()}
    assert got[1] == ("kept", ["a", "b", "c", "d"])
    assert got[2] == ("kept", ["x\ty", 'say "hi"', "c", "d"])
    assert got[3][0] == "bad_quote"
    assert got[4][0] == "bad_quote"
    assert got[5][0] == "blank"
    assert got[6] == ("kept", ["a", "b"])
    assert got[7][0] == "too_wide"
    assert got[8] == ("kept", ['a"b', 'c"', "d", "e"])
    assert got[9] == ("kept", ["", "q", "", ""])
    assert got[10][0] == "bad_quote"
    for n, line in data:
        fields, broken = B.tokenize(line) if line else ([], False)
        status = got[n][0]
        if status == "kept":
            assert got[n][1] == fields
        elif status == "bad_quote":
            assert broken


def test_width_comes_from_first_non_blank_record(spark):
    # Made-up files: one starts with blank lines, one has a single line.
    data = [("g", 1, ""), ("g", 2, ""), ("g", 3, "a\tb\tc"), ("g", 4, "a\tb\tc\td"), ("g", 5, "a"),
            ("h", 7, "x\ty"), ("h", 8, "x\ty\tz")]
    df = spark.createDataFrame([(f, n, LATEST, line) for f, n, line in data],
                               "src_file string, line_no bigint, run_date date, line string")
    got = {(r.src_file, r.line_no): r.status for r in complaint_file.classify_lines(df).collect()}
    assert got == {("g", 1): "blank", ("g", 2): "blank", ("g", 3): "kept", ("g", 4): "too_wide",
                   ("g", 5): "kept", ("h", 7): "kept", ("h", 8): "too_wide"}


def test_blank_first_lines_add_no_jobs(spark):
    def jobs_for(blank):
        # Made-up file that starts with blank lines.
        data = [("g", n, LATEST, "") for n in range(blank)] + [("g", blank, LATEST, "a\tb"), ("g", blank + 1, LATEST, "a\tb\tc")]
        df = spark.createDataFrame(data, "src_file string, line_no bigint, run_date date, line string").repartition(2)
        group = f"widths after {blank} blank lines"
        spark.sparkContext.setJobGroup(group, group)
        frame = complaint_file.classify_lines(df)
        spark.sparkContext.setJobGroup("others", "others")
        assert [r.status for r in frame.orderBy("line_no").collect()] == ["blank"] * blank + ["kept", "too_wide"]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_for(2) == jobs_for(40)


def test_first_lines_are_fetched_with_a_pushed_filter(spark, data_root, capsys):
    lines = read_landing(spark, f"{data_root}/sf0.01", "complaint_lines", LATEST)
    wanted = spark.createDataFrame([("f", 1)], "src_file string, line_no bigint")
    lines.where(F.col("line_no").isin([1])).join(F.broadcast(wanted), ["src_file", "line_no"]).explain()
    text = capsys.readouterr().out
    assert "EqualTo(line_no,1)" in text or "In(line_no, [1])" in text


def test_tokenizer_agrees_with_character_scan(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    lines: list[str] = []

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet='ab"\t ', min_size=1, max_size=14))
    def collect(line):
        lines.append(line)

    collect()
    head = "h\th\th\th"
    rows = [("f", 1, LATEST, head)] + [("f", i + 2, LATEST, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, run_date date, line string")
    got = {r.line_no: (r.status, r.fields) for r in complaint_file.classify_lines(df).collect()}
    for i, line in enumerate(lines):
        fields, broken = B.tokenize(line)
        if len(fields) > 4:
            want = ("too_wide", None)
        elif broken:
            want = ("bad_quote", None)
        else:
            want = ("kept", fields)
        status, parsed = got[i + 2]
        assert (status, parsed if status == "kept" else None) == want, repr(line)


def test_repeated_first_line_does_not_repeat_rows(spark):
    # Made-up file whose first line was landed twice.
    data = [("f", 1, "a\tb"), ("f", 1, "a\tb"), ("f", 2, "c\td"), ("f", 3, "c\td\te")]
    df = spark.createDataFrame([(f, n, LATEST, line) for f, n, line in data],
                               "src_file string, line_no bigint, run_date date, line string")
    got = sorted((r.line_no, r.status) for r in complaint_file.classify_lines(df).collect())
    assert got == [(1, "kept"), (1, "kept"), (2, "kept"), (3, "too_wide")]
