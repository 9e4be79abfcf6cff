"""Row-preserving cleaning steps: mapping, defaults, sentinels and projections.

All of them compile to a single ``Project`` over their input, so Catalyst
collapses a chain of them into one codegen stage next to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from crease.functions.text import is_blank

# A date is read only from text in ISO form; anything else becomes NULL.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _normalise(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def resolve_column(df: DataFrame, candidates: Iterable[str]) -> str | None:
    """Name of the first of ``candidates`` present in ``df``, ignoring case and spacing."""
    present = {}
    for name in df.columns:
        present.setdefault(_normalise(name), name)
    for candidate in candidates:
        hit = present.get(_normalise(candidate))
        if hit is not None:
            return hit
    return None


def _convert(df: DataFrame, source: str, target_type: str) -> Column:
    column = F.col(f"`{source}`")
    source_type = df.schema[source].dataType
    if target_type == "date":
        if isinstance(source_type, DateType):
            return column
        text = column.cast("string")
        return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    if target_type == "string" and isinstance(source_type, StringType):
        return column
    return column.try_cast(target_type)


def apply_mapping(
    df: DataFrame, mapping: Sequence[tuple[str, str, Sequence[str]]], keep: Sequence[str] = ()
) -> DataFrame:
    """Select, rename and narrow columns by a declared mapping.

    Each entry is ``(target, type, source_names)``. Sources are found by name
    ignoring case, so file and mapping order may differ. Values that do not
    fit the target type become NULL instead of failing the read (``try_cast``),
    and text is kept exactly. A source column that is absent yields NULLs.
    Columns named in ``keep`` are passed through first, unchanged.
    """
    columns = [F.col(name) for name in keep]
    for target, target_type, sources in mapping:
        source = resolve_column(df, sources)
        if source is None:
            columns.append(F.lit(None).cast(target_type).alias(target))
        else:
            columns.append(_convert(df, source, target_type).alias(target))
    return df.select(*columns)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant, per column, keeping each column's type."""
    return df.withColumns(
        {name: F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType)) for name, value in values.items()}
    )


def blank_to_sentinel(
    df: DataFrame, columns: Iterable[str], sentinel: str = "N/A", include_null: bool = True
) -> DataFrame:
    """Mark empty text (and NULL, unless ``include_null`` is False) with a sentinel."""
    return df.withColumns(
        {name: F.when(is_blank(F.col(name), include_null), F.lit(sentinel)).otherwise(F.col(name)) for name in columns}
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill missing text attributes; a column absent from ``df`` is added with the default."""
    updates = {}
    for name, value in defaults.items():
        updates[name] = F.coalesce(F.col(name), F.lit(value)) if name in df.columns else F.lit(value)
    return df.withColumns(updates)


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set columns to constant values, overwriting what was there."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: a list keeps names, a mapping is ``{output: input}``."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(source).alias(target) for target, source in columns.items()])
    return df.select(*columns)


def drop_null_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows whose key columns are NULL; empty strings pass."""
    condition = None
    for name in columns:
        check = F.col(name).isNotNull()
        condition = check if condition is None else condition & check
    return df if condition is None else df.filter(condition)


def zero_fill(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """NULL -> 0 for numeric measures, in one projection."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(0)) for name in columns})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast named columns with ``try_cast`` (text read back from files)."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})
