"""Disease spellings of observation snapshots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alternative spellings in snapshots, mapped to the model's disease names.
DISEASE_ALIASES = {"COVID-19/Omicron": "COVID-19"}

# Diseases the review tables cover.
REVIEW_DISEASES = ("COVID-19", "Influenza")


def normalize_disease(c: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Recode known alternative spellings; everything else is kept exactly."""
    col = F.col(c) if isinstance(c, str) else c
    out = col
    for alias, name in (aliases or DISEASE_ALIASES).items():
        out = F.when(col == alias, F.lit(name)).otherwise(out)
    return out
