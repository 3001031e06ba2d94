"""Time parsing and formatting: ISO-8601 wire text, UTC days and CCSDS day-segmented time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundseg.config import CDS_EPOCH_UNIX_MS, MS_PER_DAY

# yyyy-MM-ddTHH:mm:ss, optional fraction, optional offset (Z or +hh:mm / -hh:mm); \z is the
# very end of the text (a final line break does not pass).
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"
_MICROS_PER_DAY = 86_400_000_000
_CDS_EPOCH_US = CDS_EPOCH_UNIX_MS * 1000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(text) -> Column:
    """UTC instant of ISO-8601 text; null for anything else.

    Text without an offset is read as UTC, so the result never depends on the
    session time zone.  Fractions beyond microseconds are truncated.  Bare
    times, bare years, junk and impossible dates give null instead of failing.
    """
    text = _col(text)
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_PATTERN), zoned.try_cast("timestamp"))


def utc_day(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_minute(ts) -> Column:
    """Instant truncated to its UTC minute."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))


def utc_hour(ts) -> Column:
    """Instant truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def wire_time_text(ts) -> Column:
    """Wire form of an instant: yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00 in UTC.

    The fraction is written only when the microseconds are non-zero.
    """
    ts = _col(ts)
    micros = F.unix_micros(ts)
    frac = F.pmod(micros, F.lit(1_000_000))
    day = utc_day(ts).cast("string")
    sec_of_day = F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(86_400))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (sec_of_day / 3600).cast("int"),
        ((sec_of_day % 3600) / 60).cast("int"),
        (sec_of_day % 60).cast("int"),
    )
    fraction = F.when(frac != 0, F.format_string(".%06d", frac)).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(day, F.lit("T"), clock, fraction, F.lit("+00:00")))


def cds_millis(ts) -> Column:
    """Whole milliseconds since the CCSDS epoch, microseconds floored toward earlier time."""
    x = F.unix_micros(_col(ts)) - F.lit(_CDS_EPOCH_US)
    return ((x - F.pmod(x, F.lit(1000))) / F.lit(1000)).cast("bigint")


def cds_day(ts) -> Column:
    """Days since 2000-01-01 12:00 UTC, floored (negative before the epoch)."""
    m = cds_millis(ts)
    return ((m - F.pmod(m, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("bigint")


def cds_ms(ts) -> Column:
    """Milliseconds into the CCSDS day, 0 <= value < 86,400,000."""
    return F.pmod(cds_millis(ts), F.lit(MS_PER_DAY)).cast("bigint")


def cds_to_timestamp(day, ms) -> Column:
    """Instant at ``day`` days and ``ms`` milliseconds after the CCSDS epoch."""
    micros = (
        F.lit(_CDS_EPOCH_US)
        + _col(day).cast("bigint") * F.lit(_MICROS_PER_DAY)
        + _col(ms).cast("bigint") * F.lit(1000)
    )
    return F.timestamp_micros(micros)
