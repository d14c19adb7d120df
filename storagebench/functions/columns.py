"""Built-in column expressions used across the operators.

Everything here is a plain ``pyspark.sql.functions`` composition, so it stays
inside whole-stage code generation. Times are rendered in the session zone,
which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storagebench.schemas import READ_STAGE, WRITE_STAGE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_key(*cols: str | Column, sep: str = "_") -> Column:
    """Join the string forms of ``cols`` with ``sep``, skipping NULL parts.

    Timestamps render as ``yyyy-MM-dd HH:mm:ss`` plus the fraction without
    trailing zeros, which is Spark's own cast to string.
    """
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def row_hash(columns: list[str], seed: int) -> Column:
    """64-bit hash of the named columns, in which NULL differs from every value."""
    values = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(*(F.when(c.isNull(), "0").otherwise("1") for c in values)) if values else F.lit("")  # hashes skip NULLs
    return F.xxhash64(F.lit(seed), nulls, *values)


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch; zone-less timestamps are read in the session zone."""
    return F.unix_micros(_col(ts).cast("timestamp"))


def seconds_between(end: str | Column, start: str | Column) -> Column:
    """``end - start`` in seconds with microsecond precision; NULL if either is NULL."""
    return (micros(end) - micros(start)) / F.lit(1_000_000.0)


def whole_seconds(ts: str | Column) -> Column:
    """Truncate a timestamp to the whole second."""
    return F.date_trunc("second", _col(ts))


def iso_utc(ts: str | Column) -> Column:
    """ISO-8601 text such as ``2024-01-07T07:12:18+00:00``.

    Six fraction digits appear only when the fraction is non-zero; NULL stays
    NULL. Requires the session zone to be UTC.
    """
    ts = _col(ts).cast("timestamp")
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    body = F.when(micros(ts) % 1_000_000 == 0, whole).otherwise(fraction)
    return F.concat(body, F.lit("+00:00"))


def lower_trim(c: str | Column) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(F.trim(_col(c)))


_BATCH_PATTERN = rf"^({WRITE_STAGE}|{READ_STAGE})-(.*)-([^-]*)$"
_STAGE_PATTERN = rf"^({WRITE_STAGE}|{READ_STAGE})-"


def batch_parts(batch_id: str | Column) -> dict[str, Column]:
    """Split ``{stage}-{format}-{execution_id}`` into its three parts.

    The stage is set when the ID starts with a known stage and a dash; the
    format is the text between that prefix and the last dash and the
    execution ID the text after the last dash. Other IDs give NULLs.
    """
    b = _col(batch_id)
    matched = b.rlike(_BATCH_PATTERN)
    stage = F.when(b.rlike(_STAGE_PATTERN), F.regexp_extract(b, _STAGE_PATTERN, 1))
    fmt = F.when(matched, F.regexp_extract(b, _BATCH_PATTERN, 2))
    execution_id = F.when(matched, F.regexp_extract(b, _BATCH_PATTERN, 3))
    return {"stage": stage, "format": fmt, "execution_id": execution_id}


_FOLDER_PATTERN = r"^data/([^/]+)/([^/]+)/"


def object_folder(name: str | Column) -> dict[str, Column]:
    """The run folder ``data/{format}/{execution_id}/`` an object lies in.

    Both parts are non-empty and free of ``/``; other names give NULLs.
    """
    n = _col(name)
    inside = n.rlike(_FOLDER_PATTERN)
    return {
        "format": F.when(inside, F.regexp_extract(n, _FOLDER_PATTERN, 1)),
        "execution_id": F.when(inside, F.regexp_extract(n, _FOLDER_PATTERN, 2)),
    }


def last_segment(name: str | Column) -> Column:
    """The text after the final ``/`` of an object name (empty for folders)."""
    return F.regexp_extract(_col(name), r"([^/]*)$", 1)
