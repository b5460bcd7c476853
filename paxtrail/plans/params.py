"""Default parameters of the packaged jobs.

Every job takes its day, month, cutoff and run time as arguments; these are
the values used when a caller gives none, chosen inside the period the feeds
cover so that a run without arguments reports on real traffic. Production
schedules pass their own (usually yesterday and the current time).
"""

import datetime as dt

REPORT_DAY = dt.date(2024, 3, 15)
REPORT_MONTH = "202403"
FIRST_MONTH, LAST_MONTH = "202401", "202406"
FIRST_DAY, LAST_DAY = dt.date(2024, 1, 1), dt.date(2024, 7, 15)
AS_OF = dt.date(2024, 3, 16)  # periods default to the one containing as_of minus one day
RUN_TIME = dt.datetime(2024, 7, 16, 0, 0, 0)
CUTOFF = dt.datetime(2024, 6, 1, 0, 0, 0)
BATCH_START = dt.datetime(2024, 3, 1, 0, 0, 0)
BATCH_END = dt.datetime(2024, 3, 2, 0, 0, 0)
PERIOD_AS_OF = dt.datetime(2024, 5, 15, 10, 30, 0)

# Checkpoint log ids of the two polling pipelines.
JOURNEYS_PIPELINE = "endtimestamp"
MIRRORS_PIPELINE = "alladata_timestamp"
OVERLAP = dt.timedelta(hours=1)
DONOR_HORIZON_DAYS = 30
