"""Readers of the four raw inputs: catalog tables, Parquet, CSV and JSON arrays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crease.schemas import STADIUM_JSON_SCHEMA

# Parquet copies of the raw inputs, one file or folder per table under a root.
RAW_TABLE_NAMES = ("deliveries_raw", "matches_raw", "standings_raw", "stadiums_raw")

# Text options that keep values exactly: no trimming, '' distinct from NULL
# (NULL is written as \N), quotes doubled inside quoted values. Backslashes and
# line breaks are escaped, so every record is one line and a value \N isn't NULL.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "escape": '"',
}


def holds_any(text: Column, characters: str) -> Column:
    """True for a text with at least one of the characters."""
    return reduce(Column.__or__, [F.contains(text, F.lit(c)) for c in characters])


def escape_text(df: DataFrame) -> DataFrame:
    """``df`` with backslashes and line breaks in its text columns written as \\\\, \\n and \\r.

    Few values hold one, and looking for them is much cheaper than replacing them.
    """
    def escaped(name: str) -> Column:
        value = F.col(f"`{name}`")
        changed = F.replace(value, F.lit("\\"), F.lit("\\\\"))
        changed = F.replace(F.replace(changed, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
        return F.when(holds_any(value, "\\\n\r"), changed).otherwise(value).alias(name)

    return df.select(*[escaped(name) if kind == "string" else F.col(f"`{name}`") for name, kind in df.dtypes])


def unescape_text(df: DataFrame) -> DataFrame:
    """The reverse of ``escape_text`` for a table whose columns are all text."""
    def unescaped(name: str) -> Column:
        value = F.col(f"`{name}`")
        parts = F.transform(
            F.split(value, r"\\\\"),
            lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
        )
        return F.when(F.contains(value, F.lit("\\")), F.array_join(parts, "\\")).otherwise(value).alias(name)

    return df.select(*map(unescaped, df.columns))


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``{root}/{name}.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A catalog table by database and name."""
    return spark.read.table(f"`{database}`.`{table}`")


def read_csv_text(spark: SparkSession, path: str, keep_exact: bool = True) -> DataFrame:
    """A CSV file or folder with a header; every column is text.

    With ``keep_exact`` the reader uses the same options the warehouse writer
    uses, so spaces, '' and NULL survive a write/read round trip. Landing
    files from outside sources are read with ``keep_exact=False`` (see
    ``landed_csv_options``).
    """
    if keep_exact:
        return unescape_text(spark.read.options(**CSV_TEXT_OPTIONS).csv(path))
    return spark.read.options(**landed_csv_options(spark, path)).csv(path)


def landed_csv_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Reader options for a CSV file from outside: quotes doubled in quotes, an empty cell is NULL.

    A value in quotes may hold line breaks. Such a file can't be cut into parts at any line, so
    one task has to read it. A line with an odd number of quotes shows that a record goes on in
    the next line; files without one are read in parallel parts, which gives the same rows.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    broken = not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()
    return {"header": "true", "escape": '"', "multiLine": str(broken).lower()}


def declare_landed_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Enter a landed CSV file in the catalog, with its header's columns, all as text.

    The table only refers to the file; dropping it leaves the file alone.
    """
    options = landed_csv_options(spark, path)
    schema = spark.read.options(**options).csv(path).schema
    spark.catalog.createTable(f"`{database}`.`{table}`", path=path, source="csv", schema=schema, **options)


def read_json_array(spark: SparkSession, path: str, schema: str = STADIUM_JSON_SCHEMA) -> DataFrame:
    """Records of JSON array files, with ``pos``, each record's position in its array.

    Each file is read whole (one task per file, which suits small lookup data such
    as a stadium list) so the array order survives; ``pos`` carries it onward.
    Malformed text or ``[]`` gives zero rows.
    """
    text = spark.read.option("recursiveFileLookup", "false").text(path, wholetext=True)
    parsed = text.select(F.from_json("value", schema).alias("records"))
    return parsed.select(F.posexplode("records").alias("pos", "record")).select(
        F.col("pos").cast("bigint").alias("pos"), "record.*"
    )


def try_read(reader, *args) -> DataFrame | None:
    """Run a reader, returning None when the path or table does not exist; other errors stay errors."""
    try:
        return reader(*args)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        return None
