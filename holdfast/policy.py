"""Default business dates and thresholds, which can be overridden through job parameters."""

from datetime import date, datetime

# The first and last day of the analysis period.
HISTORY_START = date(2023, 9, 1)
CUTOFF_DATE = date(2025, 8, 31)

# Timestamps of the current source extract and the two preceding warehouse loads.
CURRENT_LOAD_AT = datetime(2025, 9, 1, 12)
PREVIOUS_LOAD_AT = datetime(2025, 6, 1, 12)
EARLIER_LOAD_AT = datetime(2025, 3, 1, 12)

# Users inactive for longer than these thresholds are classified as dormant or churned.
DORMANT_AFTER_DAYS = 7
CHURNED_AFTER_DAYS = 30
