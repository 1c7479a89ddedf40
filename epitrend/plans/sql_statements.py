"""DuckDB statements that state what some jobs return.

Each ``<job>.sql`` file beside the job modules is a plain SQL statement over
the input tables registered as views under their own names, using the jobs'
default parameters.  The tests run them with DuckDB and compare the results
with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    out = {}
    for entry in resources.files("epitrend.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
