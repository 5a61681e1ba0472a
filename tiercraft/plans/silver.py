"""Silver ingest: one landing of a dataset to its typed, deduplicated table.

Each dataset goes through the same steps, driven by its contract:

1. scan the landing into records, keeping source order columns;
2. name the contract columns and clean them (null tokens, casts, trimming);
3. check that the landing supplies every contract column (stop if not);
4. drop rows missing a core column and keep the first row per key, in one
   two-phase aggregate that also counts what it drops;
5. write the snapshot for the run date and store its audit (row counts and
   null rates), read from the final stage of the same job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiercraft.contracts import (
    COMPLAINT_FIELD_POSITIONS,
    STATIONS,
    VEHICLES,
    TableContract,
    silver_contract,
)
from tiercraft.functions import cleaning as C
from tiercraft.functions.naming import alias_name, snake_name
from tiercraft.operators.dedup import ROWS, VALID_ROWS, first_per_key
from tiercraft.session import store_table
from tiercraft.sources import complaint_file, station_pages, vehicle_csv
from tiercraft.sources.landings import read_dataset_landing
from tiercraft.sources.snapshots import SnapshotStore

# Source-order columns of each dataset's records.
ORDER = {
    "complaints": ("src_file", "line_no"),
    "stations": ("page_id", "pos"),
    "vehicles": ("file_name", "rec_no"),
}

TEXT_COLUMNS = list(COMPLAINT_FIELD_POSITIONS)


# ---------------------------------------------------------------- complaints
def complaint_fields(lines: DataFrame) -> DataFrame:
    """Kept complaint records named into the twelve columns, as raw text."""
    return complaint_file.project_fields(complaint_file.scan_records(lines))


def complaint_tokens(lines: DataFrame) -> DataFrame:
    """:func:`complaint_fields` with null-like tokens turned into null."""
    return complaint_file.apply_null_tokens(complaint_fields(lines), TEXT_COLUMNS)


def type_complaints(tokens: DataFrame) -> DataFrame:
    """Typed complaint columns; ``odi_number`` and ``summary`` stay as read."""
    return tokens.select(
        "src_file",
        "line_no",
        F.col("odi_number"),
        C.compact_date("received_date").alias("received_date"),
        C.upper_key(C.clean_text("make")).alias("make"),
        C.upper_key(C.clean_text("model")).alias("model"),
        C.to_int64("model_year").alias("model_year"),
        C.upper_key(C.clean_text("state")).alias("state"),
        C.to_flag("crash").alias("crash"),
        C.to_flag("fire").alias("fire"),
        C.to_int64("number_of_injured").alias("number_of_injured"),
        C.to_int64("number_of_deaths").alias("number_of_deaths"),
        C.clean_text("component").alias("component"),
        F.col("summary"),
    )


# ------------------------------------------------------------------ stations
def station_texts(elements: DataFrame) -> DataFrame:
    """Contract columns of each station element, as text (``None`` if absent)."""
    return _named_texts(station_pages.element_fields(elements))


def _named_texts(fields: DataFrame) -> DataFrame:
    return fields.select("page_id", "pos", *[F.col("fields").getItem(c).alias(c) for c in STATIONS.columns])


def type_stations(texts: DataFrame) -> DataFrame:
    """Typed station columns.  JSON values carry no null tokens."""
    return texts.select(
        "page_id",
        "pos",
        C.to_int64("id").alias("id"),
        F.col("station_name"),
        C.clean_text("fuel_type_code").alias("fuel_type_code"),
        C.upper_key(C.clean_text("state")).alias("state"),
        C.clean_text("city").alias("city"),
        F.col("zip"),
        C.to_double("latitude").alias("latitude"),
        C.to_double("longitude").alias("longitude"),
        C.clean_text("status_code").alias("status_code"),
        C.clean_text("access_code").alias("access_code"),
    )


def station_rows(pages: DataFrame) -> DataFrame:
    """Typed station elements of the given pages, before dropping and dedup."""
    return type_stations(station_texts(station_pages.scan_elements(pages)))


def checked_station_rows(pages: DataFrame) -> DataFrame:
    """:func:`station_rows`, stored; raises if no station has some contract column.

    The same pass over the JSON finds the columns and the rows.
    """
    fields = station_pages.element_fields(station_pages.scan_elements(pages))
    found = Observation(f"station_columns_{uuid.uuid4().hex}")
    present = [F.coalesce(F.max(F.map_contains_key("fields", c)), F.lit(False)).alias(c) for c in STATIONS.columns]
    rows = store_table(type_stations(_named_texts(fields.observe(found, *present))), "station-rows")
    missing = [c for c in STATIONS.columns if not found.get[c]]
    if missing:
        raise schema_error("silver_stations", missing)
    return rows


# ------------------------------------------------------------------ vehicles
def vehicle_texts(files: DataFrame) -> DataFrame:
    """Contract columns of each vehicle record as raw text, null tokens applied.

    A contract column absent from a record's file is null.
    """
    recs = vehicle_csv.contract_values(vehicle_csv.scan_records(files))
    return recs.select(
        "file_name", "rec_no",
        *[C.null_tokens(F.col("fields").getItem(c)).alias(c) for c in VEHICLES.columns],
    )


def type_vehicles(texts: DataFrame) -> DataFrame:
    return texts.select(
        "file_name",
        "rec_no",
        C.to_int64("id").alias("id"),
        C.to_int64("year").alias("year"),
        C.upper_key(C.clean_text("make")).alias("make"),
        C.upper_key(C.clean_text("model")).alias("model"),
        C.clean_text("fuel_type1").alias("fuel_type1"),
        C.to_double("city08").alias("city08"),
        C.to_double("highway08").alias("highway08"),
        C.to_double("comb08").alias("comb08"),
        C.to_double("co2tailpipegpm").alias("co2tailpipegpm"),
    )


def vehicle_rows(files: DataFrame) -> DataFrame:
    return type_vehicles(vehicle_texts(files))


# ------------------------------------------------------- contract column check
def _missing_array(present: dict[str, Column], contract: TableContract) -> Column:
    flags = [F.when(~present[c], F.lit(c)) for c in contract.columns]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def missing_columns_by_date(spark: SparkSession, landing_dir: str, dataset: str) -> DataFrame:
    """``dataset, run_date, missing_columns`` for every landing of a dataset.

    Complaints name columns by position, so none can be missing.  Stations
    are checked on the normalised top-level keys of every element, vehicles
    on the normalised header of every file.
    """
    contract = silver_contract(dataset)
    landing = read_dataset_landing(spark, landing_dir, dataset)
    if dataset == "complaints":
        out = landing.select("run_date").distinct().select(
            "run_date", F.lit([]).cast("array<string>").alias("missing_columns")
        )
    elif dataset == "stations":
        keys = station_pages.element_fields(station_pages.scan_elements(landing)).select(
            "run_date", F.map_keys("fields").alias("names")
        )
        present = {c: F.max(F.array_contains("names", c)) for c in contract.columns}
        agg = keys.groupBy("run_date").agg(
            *[F.coalesce(v, F.lit(False)).alias(k) for k, v in present.items()]
        )
        out = agg.select("run_date", _missing_array({c: F.col(c) for c in contract.columns}, contract).alias("missing_columns"))
        # Landings whose pages hold no station at all supply no column.
        all_dates = landing.select("run_date").distinct()
        out = all_dates.join(out, "run_date", "left").select(
            "run_date",
            F.coalesce("missing_columns", F.lit(contract.columns).cast("array<string>")).alias("missing_columns"),
        )
    else:
        headers = landing.select(
            "run_date",
            F.transform(vehicle_csv.header_fields(F.col("body")), lambda h: alias_name("vehicles", snake_name(h))).alias("names"),
        )
        present = {c: F.max(F.array_contains("names", c)) for c in contract.columns}
        agg = headers.groupBy("run_date").agg(*[v.alias(k) for k, v in present.items()])
        out = agg.select("run_date", _missing_array({c: F.col(c) for c in contract.columns}, contract).alias("missing_columns"))
    return out.select(F.lit(dataset).alias("dataset"), "run_date", "missing_columns")


def schema_error(table: str, missing: list[str]) -> ValueError:
    return ValueError(f"[SCHEMA] {table}: missing required columns: {missing}")


def require_columns(spark: SparkSession, landing_dir: str, dataset: str, run_date: dt.date) -> None:
    """Stop with ``[SCHEMA] <table>: missing required columns: [...]`` if needed.

    Complaint columns go by position, so for complaints only an absent landing stops.
    """
    if dataset == "complaints":
        if read_dataset_landing(spark, landing_dir, dataset, run_date).isEmpty():
            raise ValueError(f"no complaint file has landed for {run_date}")
        return
    rows = (
        missing_columns_by_date(spark, landing_dir, dataset)
        .where(F.col("run_date") == F.lit(run_date))
        .select("missing_columns")
        .collect()
    )
    missing = list(rows[0].missing_columns) if rows else silver_contract(dataset).columns
    if missing:
        raise schema_error(f"silver_{dataset}", missing)


# ------------------------------------------------------------------ pipeline
def typed_rows(spark: SparkSession, landing_dir: str, dataset: str, run_date: dt.date) -> DataFrame:
    """Cleaned and typed rows of one landing, with source-order columns."""
    landing = read_dataset_landing(spark, landing_dir, dataset, run_date)
    if dataset == "complaints":
        return type_complaints(complaint_tokens(landing))
    if dataset == "stations":
        return station_rows(landing)
    return vehicle_rows(landing)


def core_present(contract: TableContract) -> Column | None:
    if not contract.core:
        return None
    cond = None
    for c in contract.core:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def deduplicate(typed: DataFrame, dataset: str, drop_invalid_keys: bool = True) -> DataFrame:
    """Drop rows missing a core column, then keep the first row per key.

    Returns the contract columns plus ``__rows`` (rows seen for the key) and
    ``__valid_rows`` (rows with every core column).  With
    ``drop_invalid_keys=False`` keys without a valid row are kept, for
    counting, and must be filtered on ``__valid_rows > 0``.
    """
    contract = silver_contract(dataset)
    return first_per_key(
        typed, contract.key, ORDER[dataset], core_present(contract), drop_invalid_keys
    ).select(*contract.columns, ROWS, VALID_ROWS)


def silver_frame(spark: SparkSession, landing_dir: str, dataset: str, run_date: dt.date) -> DataFrame:
    """The silver table of one landing, as a lazy frame (nothing is written)."""
    contract = silver_contract(dataset)
    return deduplicate(typed_rows(spark, landing_dir, dataset, run_date), dataset).select(
        *contract.columns
    )


@dataclass
class SilverAudit:
    """Row audit and null rates of one silver snapshot."""

    dataset: str
    run_date: dt.date
    parsed_rows: int
    silver_rows: int
    duplicates_removed: int
    dropped_missing_core: int
    output: str
    null_rates: list[dict] = field(default_factory=list)


AUDIT_SCHEMA = T.StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": "dataset", "type": "string", "nullable": True, "metadata": {}},
        {"name": "parsed_rows", "type": "long", "nullable": True, "metadata": {}},
        {"name": "silver_rows", "type": "long", "nullable": True, "metadata": {}},
        {"name": "duplicates_removed", "type": "long", "nullable": True, "metadata": {}},
        {"name": "dropped_missing_core", "type": "long", "nullable": True, "metadata": {}},
        {"name": "output", "type": "string", "nullable": True, "metadata": {}},
        {"name": "null_rates", "type": {"type": "array", "containsNull": True, "elementType": {
            "type": "struct", "fields": [
                {"name": "column", "type": "string", "nullable": True, "metadata": {}},
                {"name": "ordinal", "type": "integer", "nullable": True, "metadata": {}},
                {"name": "null_rate", "type": "double", "nullable": True, "metadata": {}},
            ]}}, "nullable": True, "metadata": {}},
    ],
})


def ingest(
    spark: SparkSession,
    store: SnapshotStore,
    landing_dir: str,
    dataset: str,
    run_date: dt.date,
) -> SilverAudit:
    """Build and store the silver snapshot of one landing, with its audit."""
    contract = silver_contract(dataset)
    if dataset == "stations":
        typed = checked_station_rows(read_dataset_landing(spark, landing_dir, dataset, run_date))
    else:
        require_columns(spark, landing_dir, dataset, run_date)
        typed = typed_rows(spark, landing_dir, dataset, run_date)
    deduped = deduplicate(typed, dataset, drop_invalid_keys=False)
    kept = F.col(VALID_ROWS) > 0
    # A unique name: ingests of other dates may run at the same time.
    obs = Observation(f"silver_{dataset}_{run_date.isoformat()}_{uuid.uuid4().hex}")
    metrics = [
        F.coalesce(F.sum(ROWS), F.lit(0)).cast("bigint").alias("parsed_rows"),
        F.coalesce(F.sum(VALID_ROWS), F.lit(0)).cast("bigint").alias("valid_rows"),
        F.count_if(kept).cast("bigint").alias("silver_rows"),
    ] + [
        F.coalesce(F.avg(F.when(kept, F.col(c).isNull().cast("double"))), F.lit(0.0)).alias(f"null_{i}")
        for i, c in enumerate(contract.columns)
    ]
    out = deduped.observe(obs, *metrics).where(kept).select(*contract.columns)
    path = store.write(out, "silver", dataset, run_date)
    m = obs.get
    audit = SilverAudit(
        dataset=dataset,
        run_date=run_date,
        parsed_rows=int(m["parsed_rows"]),
        silver_rows=int(m["silver_rows"]),
        duplicates_removed=int(m["valid_rows"]) - int(m["silver_rows"]),
        dropped_missing_core=int(m["parsed_rows"]) - int(m["valid_rows"]),
        output=path,
        null_rates=[
            {"column": c, "ordinal": i + 1, "null_rate": float(m[f"null_{i}"])}
            for i, c in enumerate(contract.columns)
        ],
    )
    save_audit(spark, store, audit)
    return audit


def save_audit(spark: SparkSession, store: SnapshotStore, audit: SilverAudit) -> None:
    """Store the audit row next to the snapshot (``audit/silver_<dataset>``)."""
    row = asdict(audit)
    row.pop("run_date")
    df = spark.createDataFrame([row], AUDIT_SCHEMA)
    store.write(df.coalesce(1), "audit", f"silver_{audit.dataset}", audit.run_date)


def read_audit(store: SnapshotStore, dataset: str, run_date: dt.date) -> DataFrame:
    """The stored audit of one silver snapshot (one row)."""
    return store.read("audit", f"silver_{dataset}", run_date, AUDIT_SCHEMA)


def read_silver(store: SnapshotStore, dataset: str, run_date: dt.date) -> DataFrame:
    contract = silver_contract(dataset)
    return store.read("silver", dataset, run_date, contract.schema)
