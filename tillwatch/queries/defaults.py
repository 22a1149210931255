"""Default dates for the predefined queries, fixed to keep results reproducible."""

from datetime import date, datetime

RUN_TIME = datetime(2024, 3, 6, 6, 30)
LAST_STORED_DAY = date(2024, 2, 25)
TRAINING_END_DATE = date(2024, 2, 12)
FORECAST_START_DATE = date(2024, 2, 19)
SIMULATED_FAILURE_DATE = date(2024, 3, 1)
BLOCKING_TIME = datetime(2024, 2, 26, 7)
RETENTION_CUTOFF = date(2024, 2, 1)
# The earliest day restored from cold storage.
RESTORED_CUTOFF = date(2024, 1, 30)
