"""Seller history kept as versioned snapshots.

Time is cut into periods. A snapshot holds every seller's totals at the start
of one period; it is made from the latest snapshot before it and the events in
between, never from the whole history. A request then finds its seller's
history by an equi-join with the snapshot of its period, at most one period
old. Where it must be exact, the period's own events up to the request are
added.

Both tables lie in one folder: snapshots partitioned by period, events by spans
of periods and sorted by time within, so a batch of requests reads little more
than the periods it falls in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revrisk.operators.asof import EVENT_SUMS, HISTORY_COLUMNS, asof_sums, with_history_columns
from revrisk.session import path_exists

EPOCH = dt.datetime(1970, 1, 1)
# Periods whose events share a folder.
SPAN = 32
STATE_SCHEMA = f"seller_id string, {', '.join(f'{c} double' for c in EVENT_SUMS)}, first_purchase timestamp_ntz, period bigint"


class SellerHistory:
    """Snapshots and events of all sellers under ``path``.

    Periods of length ``period`` count from 1970-01-01. Events are those of
    :func:`revrisk.operators.asof.seller_events`.
    """

    def __init__(self, spark: SparkSession, path: str, period: dt.timedelta = dt.timedelta(days=1)):
        self.spark, self.period = spark, period
        self.snapshots_path, self.events_path = f"{path}/snapshots", f"{path}/events"

    def period_of(self, time: Column) -> Column:
        micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), time)
        return F.floor(micros / F.lit(self.period // dt.timedelta(microseconds=1))).cast("bigint")

    def start_of(self, period: Column) -> Column:
        """The refresh time at which a period starts."""
        seconds = period * F.lit(self.period // dt.timedelta(microseconds=1)) / F.lit(1_000_000)
        return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))

    def add_events(self, events: DataFrame) -> None:
        """Add events that no snapshot covers yet."""
        dated = events.where(F.col("ts").isNotNull()).withColumn("period", self.period_of(F.col("ts"))).withColumn("span", F.floor(F.col("period") / SPAN))
        dated.repartitionByRange("ts").sortWithinPartitions("ts").write.mode("append").partitionBy("span").parquet(self.events_path)

    def _events(self, first: int | None, last: int) -> DataFrame:
        """Events of the periods from ``first`` (or the beginning) to ``last``."""
        columns = f"seller_id string, ts timestamp_ntz, {', '.join(f'{c} double' for c in EVENT_SUMS)}, period bigint, span bigint"
        events = self.spark.read.schema(columns).parquet(self.events_path)
        if first is not None:
            events = events.where((F.col("span") >= first // SPAN) & (F.col("period") >= first))
        return events.where((F.col("span") <= last // SPAN) & (F.col("period") <= last)).drop("span")

    def _snapshots(self) -> DataFrame:
        if not path_exists(self.spark, self.snapshots_path):
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.snapshots_path)

    def refresh(self, periods: Iterable[int]) -> None:
        """Write the snapshots at the start of ``periods`` that are missing.

        One job writes them all: events are summed per seller and snapshot,
        and running sums over a seller's few snapshots give its totals. A
        repeated write of a snapshot replaces it.
        """
        saved = {r["period"] for r in self._snapshots().select("period").distinct().collect()}
        missing = sorted(set(periods) - saved)
        if not missing:
            return
        before = max((p for p in saved if p < missing[0]), default=None)
        totals = [F.sum(c).alias(c) for c in EVENT_SUMS]
        events = self._events(before, missing[-1] - 1)
        bought = F.min(F.when(F.col("e_orders") > 0, F.col("ts"))).alias("first_purchase")
        changes = events.groupBy("seller_id", "period").agg(*totals, bought)
        if before is not None:
            changes = changes.unionByName(self._snapshots().where(F.col("period") == before).withColumn("period", F.col("period") - 1))
        # An event shows in the first snapshot after its period has begun.
        shown = F.array_min(F.filter(F.array(*[F.lit(p).cast("bigint") for p in missing]), lambda p: p > F.col("period")))
        changes = changes.withColumn("period", shown).groupBy("seller_id", "period").agg(*totals, F.min("first_purchase").alias("first_purchase"))
        in_order = Window.partitionBy("seller_id").orderBy("period")
        until = F.coalesce(F.lead("period").over(in_order), F.lit(missing[-1] + 1))
        running = changes.select("seller_id", "period", until.alias("until"), *[F.sum(c).over(in_order).alias(c) for c in EVENT_SUMS], F.min("first_purchase").over(in_order).alias("first_purchase"))
        valid = F.filter(F.array(*[F.lit(p).cast("bigint") for p in missing]), lambda p: (p >= F.col("period")) & (p < F.col("until")))
        snapshots = running.withColumn("period", F.explode(valid)).drop("until")
        snapshots.repartitionByRange("period", "seller_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(self.snapshots_path)

    def _probes(self, requests: DataFrame) -> tuple[DataFrame, list[int]]:
        """Requests with their period, and the distinct periods, whose number
        depends on the time that the requests span only."""
        probes = requests.select("request_id", "seller_id", "received_at", self.period_of(F.col("received_at")).alias("period"))
        periods = [r["period"] for r in probes.select("period").where(F.col("period").isNotNull()).distinct().collect()]
        self.refresh(periods)
        return probes, periods

    def at_refresh(self, requests: DataFrame) -> DataFrame:
        """request_id, snapshot_as_of and the history columns as of the latest
        refresh before each request (request_id, seller_id, received_at)."""
        probes, periods = self._probes(requests)
        snapshots = self._snapshots().where(F.col("period").isin(periods))
        known = probes.join(snapshots, ["period", "seller_id"], "left").withColumn("cutoff", self.start_of(F.col("period")))
        return with_history_columns(self._named(known)).select("request_id", F.col("cutoff").alias("snapshot_as_of"), *HISTORY_COLUMNS)

    def at_receipt(self, requests: DataFrame) -> DataFrame:
        """request_id and the history columns as of the moment each request
        (request_id, seller_id, received_at) was received."""
        probes, periods = self._probes(requests)
        snapshots = self._snapshots().where(F.col("period").isin(periods))
        both = F.concat_ws(":", "period", "seller_id").alias("within")
        events = self._events(min(periods, default=0), max(periods, default=0)).where(F.col("period").isin(periods)).select("*", both)
        since = asof_sums(events, probes.select("request_id", both, F.col("received_at").alias("cutoff")), "within", EVENT_SUMS, "request_id")
        began = events.where(F.col("e_orders") > 0).groupBy("period", "seller_id").agg(F.min("ts").alias("began"))
        joined = probes.join(snapshots, ["period", "seller_id"], "left").join(began, ["period", "seller_id"], "left")
        joined = joined.join(since.withColumnsRenamed({c: f"new_{c}" for c in EVENT_SUMS}), "request_id", "left")
        zero = F.lit(0.0)
        summed = joined.withColumns(
            {c: F.coalesce(c, zero) + F.coalesce(f"new_{c}", zero) for c in EVENT_SUMS} | {"first_purchase": F.coalesce("first_purchase", "began"), "cutoff": F.col("received_at")}
        )
        return with_history_columns(self._named(summed)).select("request_id", *HISTORY_COLUMNS)

    @staticmethod
    def _named(sums: DataFrame) -> DataFrame:
        return sums.withColumnsRenamed({c: c.removeprefix("e_") for c in EVENT_SUMS})
