"""Time keys in UTC that do not depend on the session time zone.

``minute_start`` truncates the instant itself, and labels are put together from the
instant's day, minute and microseconds.  Results are therefore the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_start(ts: Column | str) -> Column:
    """Start of the UTC calendar minute holding ``ts``, as a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_MINUTE)))


def _date_text(ts: Column | str) -> Column:
    # Formatting a timestamp would shift hours that the session's time zone skips in spring.
    return F.date_from_unix_date(epoch_day(ts)).cast("string")


def _two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")


def minute_label(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` label of the UTC minute of ``ts``."""
    return F.concat(_date_text(ts), F.lit(" "), clock_minute_label(ts))


def clock_minute_label(ts: Column | str) -> Column:
    """``HH:mm`` time-of-day label in UTC, the same for every day."""
    return clock_label(minute_of_day(ts))


def minute_of_day(ts: Column | str) -> Column:
    """Minute of the UTC day holding ``ts``, 0 to 1439, as an integer.

    A cheap grouping key for time-of-day tables: group on it and render the
    label with :func:`clock_label` on the (at most 1440) result rows only.
    """
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY))
    return (micros / F.lit(_MICROS_PER_MINUTE)).cast("int")


def clock_label(minute: Column | str) -> Column:
    """``HH:mm`` label of a minute of the day (see :func:`minute_of_day`)."""
    m = _col(minute)
    return F.concat(_two_digits((m / 60).cast("int")), F.lit(":"), _two_digits(m % 60))


def iso_text(ts: Column | str) -> Column:
    """ISO-8601 text with microseconds, ``yyyy-MM-ddTHH:mm:ss.SSSSSS``, in UTC."""
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_MINUTE))
    second = F.format_string(":%02d.%06d", (micros / 1_000_000).cast("int"), micros % 1_000_000)
    return F.concat(_date_text(ts), F.lit("T"), clock_minute_label(ts), second)


def epoch_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC day holding ``ts``, as an integer.

    A cheap grouping key for daily tables; render it with
    ``date_from_unix_date`` on the result rows.
    """
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
