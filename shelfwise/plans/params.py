"""Default dates of the jobs; every job takes them as keyword arguments."""

import datetime as dt

# Sales history and the last stock level of the extracts.
HISTORY_START = dt.date(2021, 1, 1)
HISTORY_END = dt.date(2025, 12, 31)
# Cutoff of history-based answers and the month they plan for.
AS_OF = dt.date(2025, 12, 31)
TARGET_YEAR, TARGET_MONTH = 2026, 1
# Months whose restock plan is replayed.
REPLAY_FIRST, REPLAY_LAST = dt.date(2025, 1, 1), dt.date(2025, 12, 1)
# Planning horizon of the demand plan and the stock ledger.
HORIZON_START = dt.date(2026, 1, 1)
HORIZON_END = dt.date(2026, 3, 31)
# Forecast back-test: train up to the cutoff, forecast the following quarter.
FORECAST_CUTOFF = dt.date(2025, 9, 30)
FORECAST_END = dt.date(2025, 12, 31)
