"""DataFrame -> DataFrame operators the table builders are composed of."""

from crease.operators.joins import bounded_broadcast, fits_broadcast
from crease.operators.keys import dense_ids, key_map, sequence_within
from crease.operators.mapping import (
    apply_mapping,
    blank_to_sentinel,
    cast_columns,
    drop_null_keys,
    fill_nulls,
    project,
    with_constants,
    with_defaults,
    zero_fill,
)
from crease.operators.rows import distinct_rows, repeated_rows

__all__ = [
    "apply_mapping",
    "blank_to_sentinel",
    "bounded_broadcast",
    "cast_columns",
    "dense_ids",
    "distinct_rows",
    "drop_null_keys",
    "fill_nulls",
    "fits_broadcast",
    "key_map",
    "project",
    "repeated_rows",
    "sequence_within",
    "with_constants",
    "with_defaults",
    "zero_fill",
]
