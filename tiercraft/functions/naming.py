"""Column-name normalisation and contract aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercraft.functions.cleaning import strip_space

# Source names that differ from the silver contract name, per dataset.
ALIASES = {
    "vehicles": {"fueltype1": "fuel_type1"},
    "stations": {},
}


def snake_name(name: Column) -> Column:
    """Trim, turn each space, ``-`` and ``/`` into ``_``, then lower-case.

    Dots are kept and camelCase is not split: ``' Fuel Type1 '`` gives
    ``fuel_type1`` and ``fuelType1`` gives ``fueltype1``.
    """
    return F.lower(F.regexp_replace(strip_space(name), r"[ /-]", "_"))


def alias_name(dataset: str, clean: Column) -> Column:
    """Map a normalised name onto its silver contract name."""
    out = clean
    for src, dst in ALIASES.get(dataset, {}).items():
        out = F.when(clean == F.lit(src), F.lit(dst)).otherwise(out)
    return out
