"""Timestamp parsing for parameters and payload fields."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start-position text: yyyy-MM-dd'T'HH:mm:ss.SSSXXX, e.g. 2024-03-06T15:00:00.000-05:00.
_START_POSITION = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{3})(Z|[+-]\d{2}:\d{2})$"
)
# ISO-8601 instant with a zone: date, 'T', time with optional fraction, then Z or +hh:mm.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def parse_start_position(text: str, name: str = "at") -> _dt.datetime:
    """Parse a ``yyyy-MM-dd'T'HH:mm:ss.SSSXXX`` parameter into an aware UTC datetime.

    Raises ValueError naming the parameter when the text does not have that form
    or names an impossible instant.
    """
    m = _START_POSITION.match(text or "")
    if not m:
        raise ValueError(f"parameter {name!r} must look like 2024-03-06T15:00:00.000-05:00, got {text!r}")
    zone = m.group(8)
    tz = _dt.timezone.utc if zone == "Z" else _dt.timezone(
        (1 if zone[0] == "+" else -1) * _dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    )
    try:
        local = _dt.datetime(*(int(m.group(i)) for i in range(1, 7)), int(m.group(7)) * 1000, tzinfo=tz)
    except ValueError as err:
        raise ValueError(f"parameter {name!r} names no valid instant: {text!r}") from err
    return local.astimezone(_dt.timezone.utc)


def iso_instant(text: Column) -> Column:
    """An ISO-8601 text with a zone (``Z`` or an offset) as an instant, else NULL."""
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def utc_literal(ts: _dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (ts.astimezone(_dt.timezone.utc) - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
