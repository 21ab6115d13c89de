"""Business rules that are parameters rather than data.

Every job takes these as keyword arguments; the values below are the defaults
the lab's dashboard uses.
"""

from __future__ import annotations

import datetime as dt

# First report date served by every daily table.
REPORTING_FLOOR = dt.date(2024, 4, 1)

# Market segments (trimmed, lower-cased) whose accounts are left out of the
# operations ratios.
EXCLUDED_SEGMENTS = ("university",)

# Default reporting period and "today" of the dashboard.
DEFAULT_PERIOD_START = dt.date(2026, 5, 1)
DEFAULT_PERIOD_END = dt.date(2026, 5, 31)
DEFAULT_AS_OF = dt.date(2026, 6, 9)

# Standard cut points, used when a tab has no target of its own for a range.
# Ratios are fractions; turnaround is in business days.
STANDARD_CUT_POINTS = {"otd": 0.92, "quality": 0.95, "tat": 5.0, "remake": 0.05}

# Direction of each judged metric: higher or lower is better.
METRIC_DIRECTION = {"otd": "higher", "quality": "higher", "tat": "lower", "remake": "lower"}

# Judged metrics in display order, and the scorecard ranges.
JUDGED_METRICS = ("otd", "quality", "tat", "remake")
RANGE_NAMES = ("day", "week", "month", "quarter", "year")
PRIOR_RANGE_NAMES = ("day_prior", "prior_month")

# Tab keys with a fixed meaning: the whole lab, and everything not broken out.
ALL_TAB = "all"
OTHER_TAB = "other"
