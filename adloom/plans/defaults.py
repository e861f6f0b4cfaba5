"""Default reporting date and time zone, used unless a run overrides them."""

from datetime import date, datetime, timezone

# The report run date; the previous day is the last complete day.
AS_OF = date(2025, 9, 9)
# The time zone for reports that are not account-specific.
REPORTING_ZONE = "US/Eastern"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp rebuilt models."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
