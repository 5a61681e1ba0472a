"""Declarative contracts of the silver and gold tables.

A contract lists a table's columns in order with their Spark types, its key
and its core columns (rows missing any of them are dropped before
deduplication).  The ingest jobs are driven by these contracts, so a new
dataset needs a new contract rather than new operator code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    """Ordered columns, key and core columns of one table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    core: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}


def _schema(ddl: str) -> T.StructType:
    """Nullable struct from ``"name type, ..."`` with simple type names."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


COMPLAINTS = TableContract(
    name="complaints",
    schema=_schema(
        "odi_number string, received_date date, make string, model string, "
        "model_year bigint, state string, crash bigint, fire bigint, "
        "number_of_injured bigint, number_of_deaths bigint, component string, "
        "summary string"
    ),
    key=("odi_number",),
)

STATIONS = TableContract(
    name="stations",
    schema=_schema(
        "id bigint, station_name string, fuel_type_code string, state string, "
        "city string, zip string, latitude double, longitude double, "
        "status_code string, access_code string"
    ),
    key=("id",),
    core=("id", "latitude", "longitude"),
)

VEHICLES = TableContract(
    name="vehicles",
    schema=_schema(
        "id bigint, year bigint, make string, model string, fuel_type1 string, "
        "city08 double, highway08 double, comb08 double, co2tailpipegpm double"
    ),
    key=("id",),
    core=("id", "year", "make", "model"),
)

SILVER = (COMPLAINTS, STATIONS, VEHICLES)

# Zero-based positions of the complaint flat-file fields, in silver order.
COMPLAINT_FIELD_POSITIONS = {
    "odi_number": 1,
    "received_date": 15,
    "make": 3,
    "model": 4,
    "model_year": 5,
    "state": 13,
    "crash": 6,
    "fire": 8,
    "number_of_injured": 9,
    "number_of_deaths": 10,
    "component": 11,
    "summary": 19,
}

COMPLAINTS_BY_MAKE_MODEL_YEAR = TableContract(
    name="complaints_by_make_model_year",
    schema=_schema(
        "model_year bigint, make string, model string, complaint_count bigint, "
        "crash_count bigint, fire_count bigint, injured_sum bigint, deaths_sum bigint"
    ),
    key=("model_year", "make", "model"),
)

STATIONS_BY_STATE_FUEL = TableContract(
    name="stations_by_state_fuel",
    schema=_schema("state string, fuel_type_code string, station_count bigint"),
    key=("state", "fuel_type_code"),
)

FUEL_ECONOMY_BY_MAKE_YEAR = TableContract(
    name="fuel_economy_by_make_year",
    schema=_schema(
        "year bigint, make string, avg_city_mpg double, avg_highway_mpg double, "
        "avg_comb_mpg double, avg_co2_gpm double, vehicle_count bigint"
    ),
    key=("year", "make"),
)

VEHICLE_TRENDS = TableContract(
    name="vehicle_trends",
    schema=_schema(
        "model_year bigint, make string, model string, complaint_count bigint, "
        "avg_comb_mpg double, avg_co2_gpm double"
    ),
    key=("model_year", "make", "model"),
)

# Gold tables in the order they are built and reported.
GOLD = (
    COMPLAINTS_BY_MAKE_MODEL_YEAR,
    STATIONS_BY_STATE_FUEL,
    FUEL_ECONOMY_BY_MAKE_YEAR,
    VEHICLE_TRENDS,
)


def silver_contract(dataset: str) -> TableContract:
    for c in SILVER:
        if c.name == dataset:
            return c
    raise KeyError(f"unknown silver dataset: {dataset}")


def gold_contract(table: str) -> TableContract:
    for c in GOLD:
        if c.name == table:
            return c
    raise KeyError(f"unknown gold table: {table}")
