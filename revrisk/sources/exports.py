"""Load CSV exports under whatever file names they come with.

A quoted text may hold line breaks, so a line of the file need not be a row,
and Spark's reader for such files gives each file to one task. Here files are
read line by line in blocks, by many tasks. A line belongs to the row before it
if an odd number of quotes stands before it; the quotes are counted per block
first, and within each block after that. Only rows of several lines are put
together by a shuffle, and files without such rows need none of this.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revrisk.schema import RAW_TYPES, REQUIRED_COLUMNS
from revrisk.session import path_exists
from revrisk.sources.tables import cast_declared, null_tokens, require_columns

CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the CSV files at ``path`` (``value``) and their quotes."""
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select("value", "_metadata", quotes.alias("quotes"))


def csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """The text of every row (``row``) of the CSV files at ``path``, without
    their header lines. Inner quotes are doubled, so a quoted text never
    changes whether the number of quotes before a later row is even."""
    where = ["file", "block"]
    lines = csv_lines(spark, path).select(
        "value", "quotes", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")
    )
    # One row per block from here on, then running counts within blocks.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*where).agg(F.sum("quotes").alias("in_block")).select(*where, F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("before_block"))
    in_block = Window.partitionBy(*where).orderBy("line")
    before = F.col("before_block") + F.sum("quotes").over(in_block) - F.col("quotes")
    placed = lines.join(blocks, where).withColumn("starts", before % 2 == 0)
    placed = placed.withColumn("nth", F.count_if("starts").over(in_block))
    # A block may begin within a row that started in an earlier one: the last to have a start.
    started = F.when(F.col("last") > 0, F.struct("block", "last"))
    owners = placed.groupBy(*where).agg(F.max("nth").alias("last")).select(*where, F.last(started, ignorenulls=True).over(earlier).alias("owner"))
    # True for the last line of a row, the next one of which starts another row.
    complete = F.col("starts") & (F.col("quotes") % 2 == 0)
    whole = placed.where(complete).select(*where, "nth", "value")
    parts = placed.where(~complete)
    inside = parts.where(F.col("nth") > 0).select("file", F.col("block").alias("from_block"), "nth", "block", "line", "value")
    carried = parts.where(F.col("nth") == 0).join(owners, where).select("file", F.col("owner.block").alias("from_block"), F.col("owner.last").alias("nth"), "block", "line", "value")
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = inside.union(carried).groupBy("file", F.col("from_block").alias("block"), "nth").agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("value"))
    rows = whole.unionByName(joined)
    return rows.where((F.col("block") > 0) | (F.col("nth") > 1)).select(F.regexp_replace("value", r"\r\z", "").alias("row")).where(F.col("row") != "")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export as text columns, every value as it was written but
    for the texts that stand for a missing value, which become null."""
    plain = spark.read.options(**CSV_OPTIONS, lineSep="\n", header="true").csv(path)
    if csv_lines(spark, path).where((F.col("quotes") % 2 == 1) | F.col("value").contains("\r")).isEmpty():
        return null_tokens(plain)
    names = [name.removesuffix("\r") for name in plain.columns]
    schema = ", ".join(f"`{name}` string" for name in names)
    parsed = csv_rows(spark, path).select(F.from_csv("row", F.lit(schema), {**CSV_OPTIONS, "lineSep": "\n"}).alias("r"))
    return null_tokens(parsed.select(*[F.col("r")[name].alias(name) for name in names]))


def load_exports(spark: SparkSession, files: Mapping[str, str]) -> dict[str, DataFrame]:
    """Typed tables by name from ``files``, which maps each table's name to
    its CSV file. Columns are matched by name and may come in any order in the
    file; a missing file fails before anything is read."""
    for name, path in files.items():
        if not path_exists(spark, path):
            raise FileNotFoundError(f"export of table '{name}' not found: {path}")
    tables = {}
    for name, path in files.items():
        types = RAW_TYPES.get(name, {})
        table = cast_declared(read_export(spark, path), types)
        require_columns(table, name, REQUIRED_COLUMNS.get(name, ()))
        tables[name] = table.select([c for c in types if c in table.columns] + [F.col(f"`{c}`") for c in table.columns if c not in types])
    return tables


def ingest_exports(spark: SparkSession, files: Mapping[str, str], out_dir: str) -> dict[str, DataFrame]:
    """Load all exports and save them as ``{out_dir}/{name}.parquet``, the
    folder that every job takes; returns the saved tables."""
    for name, table in load_exports(spark, files).items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
    return {name: spark.read.parquet(f"{out_dir}/{name}.parquet") for name in files}
