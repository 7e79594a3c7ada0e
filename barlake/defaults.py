"""Default dates for the built-in queries. Jobs never read the system clock."""

from datetime import date, datetime, time

LOAD_TIME = time(18, 0)

RUN_DAY = date(2026, 2, 2)
RUN_AT = datetime.combine(RUN_DAY, LOAD_TIME)

# Models are trained on bars before this date and tested on the rest.
TRAINING_CUTOFF = date(2025, 10, 1)

# The last full calendar year, used for cross-symbol comparisons.
ANALYSIS_YEAR = 2025
