"""Epidemic trend release engine on Spark.

Turns the output of many epidemic trend (Rt) model runs into review and
release tables: picks the latest valid run per disease, jurisdiction and
production week, merges posterior draws and interval summaries, computes the
probability that transmission is growing and its five-way category, compares
successive observation snapshots with model estimates, and keeps a versioned
index of releases.

Layout:

* ``functions``  -- column expressions (run-time parsing, release Fridays,
  trend categories, disease spellings).
* ``sources``    -- readers for the input tables and the run store.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- the named jobs; each takes ``(spark, root, **params)``.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
