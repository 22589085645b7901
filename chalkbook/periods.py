"""Default dates for the ``queries`` entry points.

The dates are fixed rather than read from the system clock, so that query results are reproducible.
"""

from datetime import date

# The period covered by the logs, inclusive.
PERIOD_START = date(2024, 1, 1)
REPORT_DATE = date(2025, 12, 31)

# As-of date for reporting on tables maintained from the feeds.
FEED_DATE = date(2026, 1, 28)

# Models are trained on data up to this date, holding out the last quarter for evaluation.
TRAINING_CUTOFF = date(2025, 9, 30)

# The last date that leaves enough of the period to observe a four-week absence.
DROPOUT_CUTOFF = date(2025, 12, 3)
