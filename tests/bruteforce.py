"""Plain-Python versions of the jobs, used as test oracles.

They read the landing tables with pyarrow and follow the written rules line
by line, without Spark, so the Spark jobs can be checked against an
independent implementation on small inputs.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

NULL_TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
POSITIONS = {
    "odi_number": 1, "received_date": 15, "make": 3, "model": 4, "model_year": 5,
    "state": 13, "crash": 6, "fire": 8, "number_of_injured": 9, "number_of_deaths": 10,
    "component": 11, "summary": 19,
}
DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
MEASURE = re.compile(r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$")
STATION_COLS = ["id", "station_name", "fuel_type_code", "state", "city", "zip",
                "latitude", "longitude", "status_code", "access_code"]
VEHICLE_COLS = ["id", "year", "make", "model", "fuel_type1", "city08", "highway08",
                "comb08", "co2tailpipegpm"]


def rows(landing_dir, table, run_date=None):
    out = pq.read_table(f"{landing_dir}/{table}.parquet").to_pylist()
    if run_date is not None:
        out = [r for r in out if r["run_date"] == run_date]
    return out


# ---------------------------------------------------------------- cleaning
def null_token(v):
    return None if v is None or v in NULL_TOKENS else v


def strip(v):
    return None if v is None else v.strip()


def clean_text(v):
    t = strip(v)
    return None if t in ("nan", "None") else t


def upper(v):
    return None if v is None else v.upper()


def to_int(v):
    t = strip(v)
    if t is None or not DECIMAL.match(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if d != d.to_integral_value():
        return None
    i = int(d)
    return i if -(2**63) <= i < 2**63 else None


def to_double(v):
    t = strip(v)
    if t is None or not MEASURE.match(t):
        return None
    return float(t)


def to_flag(v):
    t = strip(v)
    if t is None:
        return None
    u = t.upper()
    if u in ("Y", "YES", "1"):
        return 1
    if u in ("N", "NO", "0"):
        return 0
    return to_int(u)


def compact_date(v):
    if v is None or not re.fullmatch(r"[0-9]{8}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y%m%d").date()
    except ValueError:
        return None


# The column name expected for each spelling that differs from it in the landed files.
COLUMN_NAMES = {
    "Access Code": "access_code", "City": "city", "EV Network": "ev_network", "Fuel Type Code": "fuel_type_code",
    "ID": "id", "Latitude": "latitude", "Longitude": "longitude", "State": "state", "Station Name": "station_name",
    "Status Code": "status_code", "Street Address": "street_address", "Updated At": "updated_at", "ZIP": "zip",
    "Fuel Type1": "fuel_type1", "VClass": "vclass", "atvType": "atvtype", "co2TailpipeGpm": "co2tailpipegpm",
    "createdOn": "createdon", "fuelType1": "fueltype1", " make": "make", " make ": "make", "make ": "make",
    " model": "model", " model ": "model", "model ": "model",
}


def column_name(name):
    return COLUMN_NAMES.get(name, name)


# ---------------------------------------------------------------- complaints
def tokenize(line):
    """(fields, broken, loose_count) of one line, by a character scan."""
    fields, broken = [], False
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if not closed:
                broken = True
                fields.append("".join(buf))
                break
            if j < n and line[j] != "\t":
                broken = True
                k = line.find("\t", j)
                k = n if k < 0 else k
                fields.append("".join(buf) + line[j:k])
                j = k
            else:
                fields.append("".join(buf))
            if j >= n:
                break
            i = j + 1
        else:
            k = line.find("\t", i)
            if k < 0:
                fields.append(line[i:])
                break
            fields.append(line[i:k])
            i = k + 1
    return fields, broken


def classify(landing_dir, run_date=None):
    """Every line with status blank / too_wide / bad_quote / kept, and its fields."""
    lines = sorted(rows(landing_dir, "complaint_lines", run_date), key=lambda r: (r["src_file"], r["line_no"]))
    width = {}
    out = []
    for r in lines:
        line = r["line"]
        if line == "":
            out.append((r, "blank", None, 0))
            continue
        fields, broken = tokenize(line)
        w = width.setdefault(r["src_file"], len(fields))
        if len(fields) > w:
            status = "too_wide"
        elif broken:
            status = "bad_quote"
        else:
            status = "kept"
        out.append((r, status, fields, w))
    return out


def scan_records(landing_dir, run_date):
    return [
        {"src_file": r["src_file"], "line_no": r["line_no"], "run_date": r["run_date"], "fields": f}
        for r, s, f, _ in classify(landing_dir, run_date) if s == "kept"
    ]


def complaint_fields(landing_dir, run_date):
    out = []
    for rec in scan_records(landing_dir, run_date):
        f = rec["fields"]
        row = {"src_file": rec["src_file"], "line_no": rec["line_no"]}
        for name, pos in POSITIONS.items():
            row[name] = f[pos] if pos < len(f) else None
        out.append(row)
    return out


def complaint_tokens(landing_dir, run_date):
    return [{k: (null_token(v) if k in POSITIONS else v) for k, v in r.items()}
            for r in complaint_fields(landing_dir, run_date)]


def type_complaint(t):
    return {
        "odi_number": t["odi_number"],
        "received_date": compact_date(t["received_date"]),
        "make": upper(clean_text(t["make"])),
        "model": upper(clean_text(t["model"])),
        "model_year": to_int(t["model_year"]),
        "state": upper(clean_text(t["state"])),
        "crash": to_flag(t["crash"]),
        "fire": to_flag(t["fire"]),
        "number_of_injured": to_int(t["number_of_injured"]),
        "number_of_deaths": to_int(t["number_of_deaths"]),
        "component": clean_text(t["component"]),
        "summary": t["summary"],
    }


def keep_first(records, key, order, core=()):
    """(kept rows, rows entering dedup, dropped for core)."""
    ordered = sorted(records, key=lambda r: tuple(r[c] for c in order))
    valid = [r for r in ordered if all(r[c] is not None for c in core)]
    seen, kept = set(), []
    for r in valid:
        k = tuple(r[c] for c in key)
        if k not in seen:
            seen.add(k)
            kept.append(r)
    return kept, len(valid), len(ordered) - len(valid)


def silver_complaints(landing_dir, run_date):
    typed = [dict(type_complaint(t), src_file=t["src_file"], line_no=t["line_no"])
             for t in complaint_tokens(landing_dir, run_date)]
    kept, entering, dropped = keep_first(typed, ["odi_number"], ["src_file", "line_no"])
    cols = list(POSITIONS)
    return [{c: r[c] for c in cols} for r in kept], len(typed), entering, dropped


# ---------------------------------------------------------------- stations
def elements(landing_dir, run_date):
    out = []
    for p in sorted(rows(landing_dir, "station_pages", run_date), key=lambda r: r["page_id"]):
        obj = json.loads(p["body"])
        arr = obj.get("fuel_stations") if isinstance(obj, dict) else None
        if not isinstance(arr, list):
            continue
        for i, e in enumerate(arr):
            out.append((p["page_id"], i, e))
    return out


def flatten(obj, prefix=""):
    for k, v in obj.items():
        name = f"{prefix}{k}"
        if isinstance(v, dict):
            yield from flatten(v, name + ".")
        else:
            yield name, v


def json_text(v):
    return None if v is None else json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def type_station(e):
    f = {column_name(k): v for k, v in e.items()}

    def num_int(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, float):
            return int(v) if v.is_integer() else None
        return to_int(v) if isinstance(v, str) else None

    def num_float(v):
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return to_double(v) if isinstance(v, str) else None

    return {
        "id": num_int(f.get("id")),
        "station_name": _text(f.get("station_name")),
        "fuel_type_code": clean_text(_text(f.get("fuel_type_code"))),
        "state": upper(clean_text(_text(f.get("state")))),
        "city": clean_text(_text(f.get("city"))),
        "zip": _text(f.get("zip")),
        "latitude": num_float(f.get("latitude")),
        "longitude": num_float(f.get("longitude")),
        "status_code": clean_text(_text(f.get("status_code"))),
        "access_code": clean_text(_text(f.get("access_code"))),
    }


def station_rows(landing_dir, run_date):
    return [dict(type_station(e), page_id=pid, pos=pos) for pid, pos, e in elements(landing_dir, run_date)]


def silver_stations(landing_dir, run_date):
    typed = station_rows(landing_dir, run_date)
    kept, entering, dropped = keep_first(typed, ["id"], ["page_id", "pos"], ["id", "latitude", "longitude"])
    return [{c: r[c] for c in STATION_COLS} for r in kept], len(typed), entering, dropped


# ---------------------------------------------------------------- vehicles
def vehicle_records(landing_dir, run_date=None):
    out = []
    for f in sorted(rows(landing_dir, "vehicle_files", run_date), key=lambda r: r["file_name"]):
        reader = csv.reader(io.StringIO(f["body"], newline=""))
        recs = [r for r in reader if r]
        header, body = recs[0], recs[1:]
        for i, rec in enumerate(body, start=1):
            vals = {h: (rec[j] if j < len(rec) else None) for j, h in enumerate(header)}
            out.append({"file_name": f["file_name"], "rec_no": i, "vals": vals, "header": header})
    return out


def vehicle_texts(landing_dir, run_date):
    out = []
    for r in vehicle_records(landing_dir, run_date):
        named = {}
        for k, v in r["vals"].items():
            c = column_name(k)
            c = "fuel_type1" if c == "fueltype1" else c
            named[c] = v
        row = {"file_name": r["file_name"], "rec_no": r["rec_no"]}
        for c in VEHICLE_COLS:
            row[c] = null_token(named.get(c))
        out.append(row)
    return out


def type_vehicle(t):
    return {
        "id": to_int(t["id"]),
        "year": to_int(t["year"]),
        "make": upper(clean_text(t["make"])),
        "model": upper(clean_text(t["model"])),
        "fuel_type1": clean_text(t["fuel_type1"]),
        "city08": to_double(t["city08"]),
        "highway08": to_double(t["highway08"]),
        "comb08": to_double(t["comb08"]),
        "co2tailpipegpm": to_double(t["co2tailpipegpm"]),
    }


def silver_vehicles(landing_dir, run_date):
    typed = [dict(type_vehicle(t), file_name=t["file_name"], rec_no=t["rec_no"])
             for t in vehicle_texts(landing_dir, run_date)]
    kept, entering, dropped = keep_first(typed, ["id"], ["file_name", "rec_no"], ["id", "year", "make", "model"])
    return [{c: r[c] for c in VEHICLE_COLS} for r in kept], len(typed), entering, dropped


# ---------------------------------------------------------------- gold
def group(rows_, key):
    g = defaultdict(list)
    for r in rows_:
        g[tuple(r[k] for k in key)].append(r)
    return g


def _sum(vals):
    return sum(v for v in vals if v is not None)


def _mean(vals):
    v = [x for x in vals if x is not None]
    return sum(v) / len(v) if v else None


def complaints_by_make_model_year(silver):
    out = []
    for k, rs in group(silver, ["model_year", "make", "model"]).items():
        out.append(dict(
            zip(["model_year", "make", "model"], k),
            complaint_count=sum(1 for r in rs if r["odi_number"] is not None),
            crash_count=_sum(r["crash"] for r in rs),
            fire_count=_sum(r["fire"] for r in rs),
            injured_sum=_sum(r["number_of_injured"] for r in rs),
            deaths_sum=_sum(r["number_of_deaths"] for r in rs),
        ))
    return out


def stations_by_state_fuel(silver):
    return [dict(state=k[0], fuel_type_code=k[1], station_count=sum(1 for r in rs if r["id"] is not None))
            for k, rs in group(silver, ["state", "fuel_type_code"]).items()]


def fuel_economy_by_make_year(silver):
    out = []
    for k, rs in group(silver, ["year", "make"]).items():
        out.append(dict(
            year=k[0], make=k[1],
            avg_city_mpg=_mean(r["city08"] for r in rs),
            avg_highway_mpg=_mean(r["highway08"] for r in rs),
            avg_comb_mpg=_mean(r["comb08"] for r in rs),
            avg_co2_gpm=_mean(r["co2tailpipegpm"] for r in rs),
            vehicle_count=sum(1 for r in rs if r["id"] is not None),
        ))
    return out


def fuel_economy_by_model(silver):
    return [dict(model_year=k[0], make=k[1], model=k[2],
                 avg_comb_mpg=_mean(r["comb08"] for r in rs),
                 avg_co2_gpm=_mean(r["co2tailpipegpm"] for r in rs))
            for k, rs in group(silver, ["year", "make", "model"]).items()]


def vehicle_trends(complaints_silver, vehicles_silver):
    fe = {(r["model_year"], r["make"], r["model"]): r for r in fuel_economy_by_model(vehicles_silver)}
    out = []
    for r in complaints_by_make_model_year(complaints_silver):
        k = (r["model_year"], r["make"], r["model"])
        m = fe.get(k)
        out.append(dict(model_year=k[0], make=k[1], model=k[2], complaint_count=r["complaint_count"],
                        avg_comb_mpg=m["avg_comb_mpg"] if m else None,
                        avg_co2_gpm=m["avg_co2_gpm"] if m else None))
    return out


def null_rates(silver, cols):
    n = len(silver)
    return {c: (sum(1 for r in silver if r[c] is None) / n if n else 0.0) for c in cols}
