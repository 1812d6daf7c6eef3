"""Default parameters of the ready-made jobs."""

import datetime as dt

# Reporting instant for status lights and bounded histogram windows when the
# caller gives none: the end of the published reading span.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

DEFAULT_RANGE = "24h"

# The meter that single-meter charts show when the caller names none.
DEFAULT_METER = "FM-000-00000"

# Local time of calendar days, nights and history files.
DEFAULT_ZONE = "Europe/Rome"
