"""Time-zone conversion that does not depend on the session clock.

Landed feeds carry instants (UTC) or ISO text with an offset.  Business dates
are local wall-clock dates (Seoul by default), kept as TIMESTAMP_NTZ and DATE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.session import LOCAL_ZONE

ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"
_DAY_MICROS = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(instant) -> Column:
    """An instant as its UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    micros = F.unix_micros(_col(instant))
    day = F.floor(micros / F.lit(_DAY_MICROS))
    rest = ((micros - day * F.lit(_DAY_MICROS)) / F.lit(1e6)).cast("decimal(18,6)")
    midnight = F.date_from_unix_date(day.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), rest)


def local_wall_clock(instant, zone: str = LOCAL_ZONE) -> Column:
    """An instant as local wall-clock TIMESTAMP_NTZ in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def local_date(instant, zone: str = LOCAL_ZONE) -> Column:
    return F.to_date(local_wall_clock(instant, zone))


def iso_instant(text) -> Column:
    """ISO-8601 text with an offset (optional milliseconds) to an instant; NULL if unparsable."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_WITH_OFFSET))


def iso_to_local(text, zone: str = LOCAL_ZONE) -> Column:
    return local_wall_clock(iso_instant(text), zone)


def epoch_seconds_to_local(text, zone: str = LOCAL_ZONE) -> Column:
    """Epoch seconds (number or text) to local wall-clock time; NULL if unparsable."""
    secs = _col(text).try_cast("bigint")
    return local_wall_clock(F.timestamp_seconds(secs), zone)


def local_midnight_instant(day: str, zone: str = LOCAL_ZONE) -> Column:
    """Local midnight of a date literal as TIMESTAMP_NTZ (wall clock)."""
    return F.lit(day).cast("date").cast("timestamp_ntz")


def time_block(ts, block_hours: int = 24) -> Column:
    """Index of the ``block_hours``-long wall-clock block holding ``ts`` (day blocks by default)."""
    t = _col(ts)
    hour_index = F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)
    return F.floor(hour_index / F.lit(block_hours))
