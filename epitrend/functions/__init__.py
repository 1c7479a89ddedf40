"""Column expressions used across the jobs."""

from epitrend.functions.calendar import release_friday, days_between
from epitrend.functions.categories import (
    CATEGORY_ORDER,
    NOT_ESTIMATED,
    growth_share,
    trend_category,
    threshold_category,
)
from epitrend.functions.diseases import normalize_disease
from epitrend.functions.run_time import (
    parse_instant_literal,
    run_at_instant,
    run_at_status,
)

__all__ = [
    "release_friday",
    "days_between",
    "CATEGORY_ORDER",
    "NOT_ESTIMATED",
    "growth_share",
    "trend_category",
    "threshold_category",
    "normalize_disease",
    "parse_instant_literal",
    "run_at_instant",
    "run_at_status",
]
