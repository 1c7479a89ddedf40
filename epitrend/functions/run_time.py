"""Parsing of the ``run_at`` field of run metadata.

A model run records when it ran as local ISO time with an offset, for example
``2025-01-29T09:33:41-0500``.  The instant of a run is that local time minus
the offset, kept as a UTC wall-clock ``TIMESTAMP_NTZ`` so that results never
depend on the session time zone.  A ``run_at`` without an offset is not an
instant and is rejected.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss followed by Z, +HHMM, -HHMM, +HH:MM or -HH:MM, and nothing
# after it (``$`` would allow a line end).  Seconds end at 59, offsets at 23:59.
RUN_AT_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)"
    r"(Z|([+-])([01]\d|2[0-3]):?([0-5]\d))\z"
)
# The same local time with no offset at all.
LOCAL_ONLY_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def _group(c: Column, i: int) -> Column:
    return F.regexp_extract(c, RUN_AT_PATTERN, i)


def _instant_sql(name: str) -> str:
    """The same expression as :func:`run_at_instant`, as SQL over a named column."""
    c = f"`{name}`"
    pat = RUN_AT_PATTERN.replace("\\", "\\\\")

    def g(i: int) -> str:
        return f"regexp_extract({c}, '{pat}', {i})"

    local = (
        f"try_make_timestamp_ntz(int({g(1)}), int({g(2)}), int({g(3)}), "
        f"int({g(4)}), int({g(5)}), cast({g(6)} AS decimal(16,6)))"
    )
    offset = (
        f"CASE WHEN {g(7)} = 'Z' THEN 0 ELSE "
        f"(CASE WHEN {g(8)} = '-' THEN -1 ELSE 1 END) * (int({g(9)}) * 60 + int({g(10)})) END"
    )
    return f"CASE WHEN {c} RLIKE '{pat}' THEN timestampadd(MINUTE, -({offset}), {local}) END"


def run_at_instant(run_at: Column | str) -> Column:
    """UTC instant of a ``run_at`` string, or null when it is not valid.

    Given a column name, the expression is parsed by Spark in one step.
    """
    if isinstance(run_at, str):
        return F.expr(_instant_sql(run_at)).cast("timestamp_ntz")
    c = run_at
    matches = c.rlike(RUN_AT_PATTERN)
    local = F.try_make_timestamp_ntz(
        _group(c, 1).cast("int"),
        _group(c, 2).cast("int"),
        _group(c, 3).cast("int"),
        _group(c, 4).cast("int"),
        _group(c, 5).cast("int"),
        _group(c, 6).cast("decimal(16,6)"),
    )
    sign = F.when(_group(c, 8) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(_group(c, 7) == "Z", F.lit(0)).otherwise(
        sign * (_group(c, 9).cast("int") * 60 + _group(c, 10).cast("int"))
    )
    return F.when(
        matches, F.timestamp_add("MINUTE", -offset_minutes, local)
    ).otherwise(F.lit(None).cast("timestamp_ntz"))


def run_at_status(run_at: Column | str) -> Column:
    """Why a ``run_at`` cannot be used: null, ``no_offset``, ``bad_run_at``.

    Returns null when the value is a valid instant.
    """
    c = F.col(run_at) if isinstance(run_at, str) else run_at
    return (
        F.when(c.isNull(), F.lit("null_run_at"))
        .when(c.rlike(LOCAL_ONLY_PATTERN), F.lit("no_offset"))
        .when(run_at_instant(c).isNull(), F.lit("bad_run_at"))
    )


_LITERAL = re.compile(
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:?\d{2})?$"
)


def parse_instant_literal(value: str | dt.datetime) -> dt.datetime:
    """A window bound given by the caller, as a naive UTC ``datetime``.

    Accepts ISO strings with or without an offset (no offset means UTC) and
    ``datetime`` objects (aware ones are converted to UTC).
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    m = _LITERAL.match(value.strip())
    if not m:
        raise ValueError(f"not an ISO timestamp: {value!r}")
    day, clock, off = m.groups()
    stamp = dt.datetime.fromisoformat(f"{day}T{clock}")
    if off and off != "Z":
        sign = -1 if off[0] == "-" else 1
        digits = off[1:].replace(":", "")
        delta = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
        stamp = stamp - sign * delta
    return stamp
