"""Fixed run dates and timestamps for the built-in queries."""

from datetime import date

from daybook.functions.times import DAY, utc_midnight, utc_datetime
from daybook.plans.loading import LOAD_DELAY

# The stored warehouse was last loaded on this day. It is also the day that gets rolled back.
LAST_LOADED_DAY = date(2024, 3, 1)
LAST_EXTRACTION = utc_midnight(LAST_LOADED_DAY)

# The input feeds cover the runs between these two days.
NEXT_RUN_DAY = LAST_LOADED_DAY + DAY
CURRENT_RUN_DAY = date(2024, 3, 15)
CURRENT_LOAD_TIME = utc_midnight(CURRENT_RUN_DAY) + LOAD_DELAY

# Queries that run a job twice use these for the first run.
MIDWAY_RUN_DAY = date(2024, 3, 8)
FIRST_INDEXING_TIME = utc_datetime(2024, 2, 28)

FIRST_CHECKED_DAY = date(2024, 1, 1)
FIRST_PARTITION_DAY = date(2024, 2, 1)
DASHBOARD_TIME = utc_datetime(2024, 3, 1, 8)
