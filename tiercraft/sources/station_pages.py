"""Reader of station API pages.

Each landed page is one JSON object whose ``fuel_stations`` array holds the
station records.  Failed attempts carry ``errors`` instead and contribute no
rows.  Elements are kept as JSON text: reading the array with an element
type of ``string`` makes Spark's JSON reader return each element's raw JSON
text, so no Python parsing is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.functions.naming import alias_name, snake_name


def scan_elements(pages: DataFrame) -> DataFrame:
    """One row per ``fuel_stations`` element: ``page_id, run_date, pos, station``.

    ``pos`` is the zero-based position in the page's array; source order is
    ``page_id`` then ``pos``.  A body that is not valid JSON, such as a page cut
    short on its way, stops the job.
    """
    parsed = F.from_json("body", "fuel_stations array<string>", {"mode": "FAILFAST"})
    stations = parsed.getField("fuel_stations")
    return pages.select(
        "page_id", "run_date", F.posexplode(stations).alias("pos", "station")
    )


def flatten_elements(spark: SparkSession, elements: DataFrame) -> DataFrame:
    """One row per element and leaf key: ``page_id, pos, name, value``.

    Nested objects expand to ``parent.child`` names at any depth; arrays stay
    whole.  ``value`` is the leaf as JSON text, so the number 123 gives ``123``
    and the text "123" gives ``"123"``; JSON null gives null.

    The element with the most objects tells how many levels there can be.  Each step
    opens the objects that are left.
    """
    parsed = elements.select("page_id", "pos", F.parse_json("station").alias("value"))
    # Each element has a schema of its own: a merged one hides objects that are numbers elsewhere.
    objects = F.regexp_count(F.schema_of_variant("value"), F.lit("OBJECT<"))
    most = parsed.agg(F.max(objects)).first()[0] or 0
    leaves = spark.sql(
        "SELECT s.page_id, s.pos, e.key AS name, e.value FROM {parsed} AS s, LATERAL variant_explode(s.value) AS e",
        parsed=parsed,
    )
    for _ in range(most - 1):
        leaves = spark.sql(
            """SELECT l.page_id, l.pos, concat_ws('.', l.name, e.key) AS name, coalesce(e.value, l.value) AS value
            FROM {leaves} AS l,
            LATERAL variant_explode_outer(CASE WHEN startswith(to_json(l.value), '{{') THEN l.value END) AS e""",
            leaves=leaves,
        )
    text = F.when(~F.is_variant_null("value"), F.to_json("value"))
    return leaves.select("page_id", "pos", "name", text.alias("value")).where("value IS NULL OR NOT startswith(value, '{')")


def element_fields(elements: DataFrame) -> DataFrame:
    """Top-level fields of each element as a map of normalised name to text.

    Values are texts as Spark's JSON reader renders them: strings without
    quotes, numbers in decimal, nested values as JSON.  Two keys of one
    element normalising to the same name raise an error.
    """
    raw = F.from_json("station", "map<string,string>")
    named = F.transform_keys(raw, lambda k, v: alias_name("stations", snake_name(k)))
    return elements.select("page_id", "run_date", "pos", named.alias("fields"))
