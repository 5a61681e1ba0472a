"""Jobs compared with equivalent SQL, run by DuckDB over the same tables."""

import duckdb

from tests.conftest import as_rows
from tiercraft.sources import catalog as cat

TABLES = ["complaint_lines", "station_pages", "vehicle_files", "landing_log"]


def run_sql(landing, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(sorted((e["key"], e["value"]) if isinstance(e, dict) else e for e in v))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def test_landing_integrity_sql(spark, landing):
    cols, rows = run_sql(landing, cat.LANDING_INTEGRITY_SQL)
    want = sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
    assert as_rows(cat.landing_integrity(spark, landing), cols) == want


def test_catalog_sql(spark, landing):
    cols, rows = run_sql(landing, cat.CATALOG_LANDINGS_SQL)
    want = sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
    got = sorted((tuple(norm(r[c]) for c in cols) for r in cat.catalog_landings(spark, landing).collect()), key=repr)
    assert got == want
