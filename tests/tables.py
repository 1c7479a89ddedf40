"""Build small input tables for tests, written as Parquet under a fresh folder."""

from __future__ import annotations

import datetime as dt

from epitrend.sources.tables import REQUIRED

D = dt.date


def schema_of(name: str, extra: dict[str, str] | None = None) -> str:
    cols = dict(REQUIRED[name])
    cols.update(extra or {})
    return ", ".join(f"{c} {t}" for c, t in cols.items())


def write_tables(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table (rows in the required column order, then extras) to ``root``.

    Tables not given are written empty so every job finds all its inputs.
    """
    extra = {
        "run_metadata": {"model": "string"},
        "exclusions": {"reason": "string"},
        "locations": {"population": "bigint"},
    }
    for name in REQUIRED:
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, schema_of(name, extra.get(name)))
        df.write.mode("errorifexists").parquet(f"{root}/{name}.parquet")
    return root


def meta_row(job, task, disease, geo, prod, run_at, report=None, path=None, created=None, model="m"):
    """One metadata document (made-up run ids for tests)."""
    created = created or dt.datetime(2025, 1, 29, 12, 0, 0)
    return (
        path or f"{job}/tasks/{task}/metadata.json",
        job, task, disease, geo, prod, report or prod, run_at, created, model,
    )
