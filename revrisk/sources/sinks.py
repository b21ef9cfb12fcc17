"""Save and reload the modeling table.

A path ending exactly in ``.parquet`` is written as Parquet; any other path as
CSV with a header. Both overwrite and create missing parent folders. A reload
of a missing path raises :class:`FileNotFoundError`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.schema import MODELING_TYPES
from revrisk.sources.tables import _is_path_not_found, cast_declared, read_csv_text

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that this process wrote as intermediate tables, by their unique names.
STORED: dict[str, str] = {}


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def save_table(df: DataFrame, path: str) -> str:
    """Write ``df`` to ``path`` by its suffix, overwriting; returns the format."""
    if is_parquet_path(path):
        df.write.mode("overwrite").parquet(path)
        return "parquet"
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
    return "csv"


def load_saved_table(spark: SparkSession, path: str, types: Mapping[str, str] = MODELING_TYPES) -> DataFrame:
    """Read a table written by :func:`save_table`, restoring declared types.

    On the CSV path, empty text and the usual missing-value tokens read back
    as null, so ``''`` ids and ``'nan'`` categories become null.
    """
    try:
        if is_parquet_path(path):
            return spark.read.parquet(path)
        df = read_csv_text(spark, path, multiline=True)
    except AnalysisException as err:
        if _is_path_not_found(err):
            raise FileNotFoundError(f"saved table not found: {path}") from None
        raise
    df = cast_declared(df, types)
    ordered = [c for c in types if c in df.columns] + [c for c in df.columns if c not in types]
    return df.select([F.col(f"`{c}`") for c in ordered])


def stored_copy(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read
    back: later branches read stored rows instead of recomputing the plan,
    and a lost executor costs a re-read, not a rebuild. The shuffle files
    behind the written rows are removed at once."""
    from revrisk.session import scratch_path

    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    STORED[path.rsplit("/", 1)[-1]] = path
    return spark.read.parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored_copy` wrote in this run, once nothing
    reads them any more. Other tables are left alone."""
    for table in tables:
        folders = {file.rsplit("/", 2)[-2] for file in table.inputFiles()}
        for path in filter(None, (STORED.pop(folder, None) for folder in folders)):
            delete_folder(table.sparkSession, path)
