"""Default run configuration for named queries."""

from datetime import date

from hearthwalk.config import RunConfig

# Queries deliver to a directory rather than the site, so batches need no throttling.
DEFAULTS = RunConfig(run_date=date(2024, 1, 31), batch_pause_sec=0)
