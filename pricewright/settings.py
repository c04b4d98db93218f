"""Defaults shared by several jobs. Each job accepts the ones it uses as keyword arguments."""

from datetime import date, datetime, timezone
from types import MappingProxyType

# The as-of timestamp for reports. It is fixed to keep reports reproducible;
# scheduled runs pass their own.
AS_OF = datetime(2025, 1, 10, 2, 0, tzinfo=timezone.utc)

# The index whose price dates define the trading calendar.
BENCHMARK = "^BRDX"

EXCHANGE_ZONE = "America/New_York"

# The backfill start date for a stock that has no stored prices yet.
STOCK_HISTORY_START = date(2013, 4, 27)

# Period start date overrides for stocks listed after the period's first trading day.
LISTING_DAYS = MappingProxyType({"NVQZ": date(2023, 1, 4)})
