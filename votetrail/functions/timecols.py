"""Zone-free time expressions for wall-clock (TIMESTAMP_NTZ) columns.

Log times carry no zone.  These helpers never pass through the session time
zone, so results are the same in any session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_TEXT = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 (fractions are dropped)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), _col(ts))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def seconds_between(earlier, later) -> Column:
    """Whole seconds from ``earlier`` to ``later``, both truncated to the second first."""
    return epoch_seconds(later) - epoch_seconds(earlier)


def truncate_to_minute(ts) -> Column:
    """The wall-clock minute of ``ts`` as TIMESTAMP_NTZ."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))

