"""Parameters the scheduled jobs use unless told otherwise."""

from __future__ import annotations

import datetime as dt

# The instant the jobs report for when no ``as_of`` is passed: the end of the
# seven-day log history they are scheduled over.
DEFAULT_AS_OF = dt.datetime(2026, 3, 8, 0, 0, 0, tzinfo=dt.timezone.utc)

# Lookbacks, in hours: the report's statistics and anomalies use the last
# hour; peak hours, top errors and the export the last day; the dashboard
# lets a user pick 1, 6 or 24.
STATISTICS_HOURS = 1
DAY_HOURS = 24
DASHBOARD_HOURS = 1
DASHBOARD_CHOICES = (1, 6, 24)

# History the hourly anomaly backfill walks back over from ``as_of``.
BACKFILL_HOURS = 7 * 24

# The day that a rebuild replaces: the first one with an incident in the history.
REBUILT_DAY = dt.date(2026, 3, 3)
