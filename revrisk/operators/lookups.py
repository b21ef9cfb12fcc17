"""Dimension lookups: zip centroids, integer zips and English categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrisk.functions.zips import normalize_zip, zip_as_integer


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude of every point per integer zip prefix.

    Every point counts, repeated rows and strays included; each axis skips
    its own nulls. Prefixes that do not read as a number are left out. The
    result is bounded by the number of distinct prefixes, not by points.
    """
    return (
        geolocation.select(
            zip_as_integer("geolocation_zip_code_prefix").alias("zip_prefix"),
            "geolocation_lat",
            "geolocation_lng",
        )
        .where(F.col("zip_prefix").isNotNull())
        .groupBy("zip_prefix")
        .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))
    )


def normalized_zips(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Integer zip prefix per distinct customer and seller, 0 when missing."""
    cust = customers.select(
        F.lit("customer").alias("role"),
        F.col("customer_id").alias("entity_id"),
        normalize_zip("customer_zip_code_prefix").alias("zip_prefix"),
    )
    sell = sellers.select(
        F.lit("seller").alias("role"),
        F.col("seller_id").alias("entity_id"),
        normalize_zip("seller_zip_code_prefix").alias("zip_prefix"),
    )
    return cust.unionByName(sell).dropDuplicates()


def english_names(category_translation: DataFrame) -> DataFrame:
    """``product_category_name -> product_category_english`` pairs.

    Uses ``product_category_name_english`` when present, else the table's
    second column. Returns None when the table has no name column.
    """
    cols = category_translation.columns
    if "product_category_name" not in cols:
        return None
    if "product_category_name_english" in cols:
        english = "product_category_name_english"
    else:
        others = [c for c in cols if c != "product_category_name"]
        if not others:
            return None
        english = cols[1] if len(cols) > 1 and cols[1] != "product_category_name" else others[0]
    return (
        category_translation.select(
            F.col("product_category_name").alias("tr_name"),
            F.col(f"`{english}`").cast("string").alias("tr_english"),
        )
        .where(F.col("tr_name").isNotNull())
        .dropDuplicates()
    )


def with_category_english(df: DataFrame, category_translation: DataFrame | None, missing_category: str = "nan") -> DataFrame:
    """Add ``product_category_english`` to rows carrying
    ``product_category_name``: the exact-match translation, else the original
    name, else ``missing_category`` for a null category. Without a usable
    translation table the value is the original name, or '' when null."""
    names = english_names(category_translation) if category_translation is not None else None
    if names is None:
        return df.withColumn("product_category_english", F.coalesce(F.col("product_category_name"), F.lit("")))
    joined = df.join(names, df["product_category_name"] == names["tr_name"], "left")
    return joined.withColumn(
        "product_category_english",
        F.coalesce(
            F.when(F.col("product_category_name").isNotNull(), F.coalesce(F.col("tr_english"), F.col("product_category_name"))),
            F.lit(missing_category),
        ),
    ).drop("tr_name", "tr_english")


def category_english(products: DataFrame, category_translation: DataFrame | None) -> DataFrame:
    """Each product's category in English, falling back to the original name."""
    base = products.select("product_id", "product_category_name").dropDuplicates()
    return with_category_english(base, category_translation).select(
        "product_id", "product_category_name", "product_category_english"
    )
