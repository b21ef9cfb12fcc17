"""Read the raw exports by fixed name, with declared column types.

A table ``name`` is read from ``{data_dir}/{name}.parquet``, or, when that does
not exist, from ``{data_dir}/{name}.csv``. Known columns are cast by name to
their declared type; unknown columns pass through unchanged. A missing input
raises :class:`FileNotFoundError` naming the table, and a missing required
column raises :class:`MissingColumnError` naming table and column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.schema import CSV_NULL_TOKENS, RAW_TYPES, REQUIRED_COLUMNS


class MissingColumnError(KeyError):
    """A required column is absent from an input table."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table '{table}' has no column '{column}'")
        self.table = table
        self.column = column


def _is_path_not_found(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def null_tokens(df: DataFrame, tokens: Iterable[str] = CSV_NULL_TOKENS) -> DataFrame:
    """Turn the text tokens a pandas reader treats as missing into nulls."""
    token_list = list(tokens)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string":
            c = F.when(c.isin(token_list), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(cols)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a headed CSV export as text columns, keeping quoted commas,
    doubled quotes and line breaks inside fields."""
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", "true" if multiline else "false")
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    return null_tokens(reader.csv(path))


def cast_declared(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns named in ``types`` to their type, values that do not fit
    becoming null; other columns pass through in place."""
    current = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    cols: list[Column] = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        wanted = types.get(name)
        if wanted is not None and current[name] != wanted:
            if wanted in ("bigint", "int") and current[name] == "string":
                # '3.0' is a whole number written by a float-minded exporter.
                # Large ids keep every digit, as they never pass through a double.
                c = F.coalesce(F.trim(c).try_cast(wanted), F.trim(c).try_cast("decimal(38,6)").try_cast(wanted))
            else:
                c = c.try_cast(wanted)
        cols.append(c.alias(name))
    return df.select(cols)


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> None:
    present = set(df.columns)
    for column in columns:
        if column not in present:
            raise MissingColumnError(table, column)


def load_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required: Iterable[str] | None = None,
    csv_multiline: bool = True,
) -> DataFrame:
    """Read one raw table by name, cast by declared types and checked."""
    base = data_dir.rstrip("/")
    parquet_path = f"{base}/{name}.parquet"
    try:
        df = spark.read.parquet(parquet_path)
    except AnalysisException as err:
        if not _is_path_not_found(err):
            raise
        csv_path = f"{base}/{name}.csv"
        try:
            df = read_csv_text(spark, csv_path, multiline=csv_multiline)
        except AnalysisException as err2:
            if not _is_path_not_found(err2):
                raise
            raise FileNotFoundError(f"input table '{name}' not found: {parquet_path} or {csv_path}") from None
    df = cast_declared(df, RAW_TYPES.get(name, {}))
    require_columns(df, name, REQUIRED_COLUMNS.get(name, ()) if required is None else required)
    return df


def load_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several raw tables; every one is checked before any job runs."""
    return {name: load_table(spark, data_dir, name) for name in names}
