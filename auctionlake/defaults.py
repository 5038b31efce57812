"""Default dates for job parameters. Jobs never read the system clock, so every run is reproducible."""

from datetime import date

# Run dates for jobs that read stored snapshots, landed files and captured pages, respectively.
RUN_DATE = date(2025, 6, 17)
LANDED_RUN_DATE = date(2025, 6, 22)
CDC_RUN_DATE = date(2025, 6, 24)

BACKFILL_START_DATE = date(2025, 5, 10)
BACKFILL_END_DATE = date(2025, 6, 18)

# Records that arrived before this date form the initial load of the listing master.
MASTER_CUTOFF = date(2025, 6, 10)

# Models are evaluated on lots first seen (snapshot) or first due (deadline) on or after these dates.
HOLDOUT_START_SNAPSHOT = date(2025, 6, 9)
HOLDOUT_START_DEADLINE = date(2025, 6, 6)
