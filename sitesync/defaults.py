"""Defaults shared by several jobs. Jobs take them as arguments and never read the system clock."""

from datetime import datetime

# Export time of the input tables, as assumed by the bundled jobs.
SNAPSHOT_TIME = datetime(2025, 3, 10, 12)

LOOKBACK_DAYS = 3
HEARTBEAT_INTERVAL_SECONDS = 30
LIVENESS_TIMEOUT_SECONDS = 60
