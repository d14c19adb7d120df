"""Column expressions shared by the operators."""

from storagebench.functions.columns import (
    batch_parts,
    concat_key,
    iso_utc,
    last_segment,
    lower_trim,
    micros,
    object_folder,
    row_hash,
    seconds_between,
    whole_seconds,
)

__all__ = [
    "batch_parts",
    "concat_key",
    "iso_utc",
    "last_segment",
    "lower_trim",
    "micros",
    "object_folder",
    "row_hash",
    "seconds_between",
    "whole_seconds",
]
