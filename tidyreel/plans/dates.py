"""Fixed default dates that make the folder-level queries reproducible.

Each query takes its dates as keyword arguments; scheduled jobs pass their own.
"""

from datetime import datetime

# The as-of time of the table snapshot.
RUN_TIME = datetime(2026, 7, 1)

# The time of the first backup after the snapshot.
NIGHTLY_BACKUP = datetime(2026, 7, 1, 2)

# The start of the last quarter. Models are trained on earlier data and evaluated on the rest.
LAST_QUARTER = datetime(2026, 4, 1)

# The end time of the change log.
CHANGE_LOG_END = datetime(2026, 8, 1)
