"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters; tabs stay."""
    return F.trim(col(c))


def is_blank(c: str | Column) -> Column:
    """True when the value is null or empty after trimming spaces."""
    c = col(c)
    return c.isNull() | (F.trim(c.cast("string")) == F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != F.lit(""), c)


def normalized_key(c: str | Column) -> Column:
    """Lower-cased with outer spaces removed: the key of case-blind lookups."""
    return F.lower(F.trim(col(c)))


def map_literal(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Value for ``key`` in a constant map; null for a missing or null key."""
    return F.try_element_at(map_literal(mapping), key)


def lenient_int(c: str | Column) -> Column:
    """Text read as a decimal number and truncated toward zero to a 32-bit int.

    Spaces around the number are ignored; anything that is not a plain number
    ('abc', '', '12,5') or falls outside the 32-bit range gives null.  Never
    raises, whatever the session's ANSI setting.
    """
    as_decimal = F.trim(col(c).cast("string")).try_cast("decimal(38,9)")
    as_long = as_decimal.try_cast("bigint")
    return F.when(as_long.between(INT_MIN, INT_MAX), as_long.cast("int"))


def epoch_seconds_to_timestamp(c: str | Column) -> Column:
    """The instant that many seconds after 1970-01-01 UTC."""
    return F.timestamp_seconds(col(c))


def utc_date_from_epoch(c: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of session zone."""
    return F.date_from_unix_date(F.floor(col(c) / F.lit(86400)).cast("int"))


def utc_date_from_timestamp(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month_from_epoch(c: str | Column) -> Column:
    """First day of the UTC month of an epoch-seconds value."""
    return F.trunc(utc_date_from_epoch(c), "month")


def email_domain(c: str | Column) -> Column:
    """Text between the first and second '@' (to the end without a second).

    Null when the text is null or has no '@'; '' when nothing follows it.
    """
    c = col(c)
    return F.when(F.instr(c, "@") > 0, F.substring_index(F.substring_index(c, "@", 2), "@", -1))


def email_to_url(c: str | Column) -> Column:
    """'https://www.' followed by the email's domain; null without a domain."""
    return F.concat(F.lit("https://www."), email_domain(c))


def key_text(cols: Sequence[str | Column], dtypes: Sequence[T.DataType] | None = None) -> Column:
    """One string that identifies a row's values, stable across zones and layouts.

    Timestamps enter as epoch microseconds so the session time zone does not
    change the text; nulls get their own marker.
    """
    parts = []
    for i, c in enumerate(cols):
        c = col(c)
        if dtypes is not None and isinstance(dtypes[i], (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c)
        parts.append(F.coalesce(c.cast("string"), F.lit("\u0000")))
    return F.concat_ws("\u0001", *parts) if len(parts) > 1 else parts[0]


def keyed_hash32(seed: str, key: Column) -> Column:
    """First 32 bits of MD5(seed ':' key) as a non-negative bigint."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_uniform(seed: str, key: Column) -> Column:
    """A draw in [0, 1) that depends only on the seed and the key text."""
    return keyed_hash32(seed, key) / F.lit(float(2 ** 32))


def keyed_choice(choices: Sequence[str], seed: str, key: Column) -> Column:
    """Element floor(n * u) of ``choices`` for the keyed draw u, in exact integer math."""
    n = len(choices)
    index = F.shiftright(keyed_hash32(seed, key) * F.lit(n), 32).cast("int")
    return F.get(F.array(*[F.lit(x) for x in choices]), index)


def as_utc_datetime(value: datetime | str) -> datetime:
    """A timezone-aware instant; naive values and ISO text are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value


def timestamp_literal(value: datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.lit(as_utc_datetime(value)).cast("timestamp")
