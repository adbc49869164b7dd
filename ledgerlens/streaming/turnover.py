"""Streaming jobs over ledger postings read in arrival order.

``daily_turnover_stream`` keeps per-company daily debit and credit turnover
while postings arrive, tolerating repeated deliveries and rows up to 60 days
late.  ``daily_flows_stream`` produces the categorised daily flows
incrementally and ends equal to the batch job.

Both read postings as an unbounded file stream, join the other tables as
static lookups (stream-static joins: the lookups are read per micro-batch,
the stream is never shuffled to them unless they are large), aggregate with
Spark's state store and write through a :class:`ChangelogTable`, so a
restart from the checkpoint neither loses nor double-counts postings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.categorise import daily_flows, load_rules
from ..operators.ledger import payment_type_codes
from ..sources.sinks import run_path
from ..sources.tables import SCHEMAS, between_times, read_table, table_path
from .changelog import ChangelogTable

# Postings can reach the warehouse up to 60 days after booking, and a booking
# can sit up to two days after its payment; state is kept a few days longer
# than that before the watermark lets it go.
LATE_TOLERANCE = "65 days"
# Parts into which each ledger's postings are dealt when they meet their owner.
LEDGER_PARTS = 16


def postings_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Postings at ``path`` as an unbounded stream.

    ``path`` is a landing folder of Parquet files (new files are picked up as
    they arrive) or, locally, a single Parquet file, which is streamed from
    its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS["postings"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = "://" not in path or path.startswith("file://")
    local_path = path[len("file://"):] if path.startswith("file://") else path
    if local and os.path.isfile(local_path):
        folder, name = os.path.split(local_path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def ledger_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    accounts = read_table(spark, base_dir, "accounts").select("ledger_id", "client_id")
    companies = (read_table(spark, base_dir, "companies").select("client_id", "inn")
                 .where(F.col("inn").isNotNull()))
    return accounts.join(companies, "client_id").select("ledger_id", "inn")


def with_owners(postings: DataFrame, owners: DataFrame) -> DataFrame:
    """Each posting with its ledger's owner, a ledger's postings spread over ``LEDGER_PARTS`` tasks.

    One ledger can hold a tenth of all postings, and adaptive execution can't
    split a join that feeds a stream's state.  ``owners`` is repeated for each part.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(LEDGER_PARTS - 1)))
    return (postings.withColumn("_ledger_part", F.pmod(F.hash("posting_id"), F.lit(LEDGER_PARTS)))
            .join(owners.withColumn("_ledger_part", parts), ["ledger_id", "_ledger_part"]).drop("_ledger_part"))


def event_time(ts_ntz: str) -> Column:
    """A wall-clock timestamp as the instant with that UTC wall-clock.

    Watermarks need a time-zone-aware timestamp; reading the wall-clock as
    UTC keeps one-day windows aligned to calendar days whatever the session
    time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(ts_ntz)))


def daily_turnover_stream(postings: DataFrame, owners: DataFrame, payments: DataFrame) -> DataFrame:
    """Streaming per (inn, day, counted_on) debit/credit counts, amounts and load-time range.

    Repeated deliveries of a posting are identical, so ``(posting_id,
    event_time)`` identifies it; the watermark on the event time bounds the
    de-duplication and aggregation state while still admitting rows 60 days late.
    The event time is the booking time, or the load time if the booking is
    dated later: a booking years ahead must not move the watermark, or all
    postings after it would count as late.  Such bookings are counted on the day
    they were loaded, and :class:`TurnoverTable` adds those days up.
    """
    unique = (postings.withColumn("event_time", F.least(event_time("booked_at"), event_time("loaded_at")))
              .withWatermark("event_time", LATE_TOLERANCE)
              .dropDuplicates(["posting_id", "event_time"]))
    kept = with_owners(unique, owners)
    priced = kept.join(payments.select("payment_id", "amount"), "payment_id", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    debit, credit = F.col("is_debit"), ~F.col("is_debit")
    day = F.to_date("booked_at").alias("day")
    agg = (priced.groupBy("inn", day, F.window("event_time", "1 day").alias("w"))
           .agg(F.sum(F.when(debit, 1).otherwise(0)).cast("bigint").alias("debit_count"),
                F.sum(F.when(credit, 1).otherwise(0)).cast("bigint").alias("credit_count"),
                F.coalesce(F.sum(F.when(debit, F.col("amount"))), zero).cast("decimal(28,2)")
                .alias("debit_amount"),
                F.coalesce(F.sum(F.when(credit, F.col("amount"))), zero).cast("decimal(28,2)")
                .alias("credit_amount"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at")))
    return agg.select("inn", "day", F.col("w.start").alias("counted_on"), "debit_count",
                      "credit_count", "debit_amount", "credit_amount", "first_loaded_at",
                      "last_loaded_at")


class TurnoverTable(ChangelogTable):
    """Daily turnover by ``inn`` and ``day``, stored for each day on which it was counted."""

    def __init__(self, root: str):
        super().__init__(root, ["inn", "day", "counted_on"])

    def read(self, spark: SparkSession) -> DataFrame:
        """Current turnover: one row for each ``inn`` and ``day``."""
        sums = {"debit_count": "bigint", "credit_count": "bigint", "debit_amount": "decimal(28,2)", "credit_amount": "decimal(28,2)"}
        return super().read(spark).groupBy("inn", "day").agg(
            *[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()],
            F.min("first_loaded_at").alias("first_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at"))


def run_to_table(stream: DataFrame, table: ChangelogTable, checkpoint: str,
                 available_now: bool = True):
    """Run ``stream`` in update mode into ``table``; waits when ``available_now``."""
    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(table.write_batch))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def postings_stream_turnover(spark: SparkSession, base_dir: str, root: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Run the turnover stream over the postings table and return the current result.

    ``root`` holds the checkpoint and the result table; a second run with the
    same ``root`` resumes where the first stopped.  Without it every run starts afresh.
    """
    root = root or run_path(spark, "streams", "postings_turnover")
    table = TurnoverTable(os.path.join(root, "table"))
    stream = daily_turnover_stream(
        postings_stream(spark, table_path(base_dir, "postings"), files_per_batch),
        ledger_owners(spark, base_dir), read_table(spark, base_dir, "payments"))
    run_to_table(stream, table, os.path.join(root, "checkpoint"))
    return table.read(spark)


def daily_flows_stream(spark: SparkSession, base_dir: str, postings: DataFrame) -> DataFrame:
    """Streaming categorised daily flows from a postings stream.

    Every delivered posting of the period counts, as in the batch job; the
    state is bounded by the fixed reporting period (companies x days).
    """
    ledger = (with_owners(between_times(postings, "booked_at"), ledger_owners(spark, base_dir))
              .join(read_table(spark, base_dir, "payments").select(
                  "payment_id", "purpose", "amount", "payment_type_id", "posted_at"), "payment_id")
              .join(payment_type_codes(read_table(spark, base_dir, "payment_types")),
                    "payment_type_id", "left"))
    return daily_flows(ledger, load_rules(read_table(spark, base_dir, "flow_rules")))


def ledger_stream_daily_flows(spark: SparkSession, base_dir: str, root: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Run the categorised daily-flow stream over the postings table; return the result."""
    root = root or run_path(spark, "streams", "ledger_daily_flows")
    table = ChangelogTable(os.path.join(root, "table"), ["inn", "DT"])
    stream = daily_flows_stream(
        spark, base_dir, postings_stream(spark, table_path(base_dir, "postings"), files_per_batch))
    run_to_table(stream, table, os.path.join(root, "checkpoint"))
    return table.read(spark).select("inn", "DT", "cutoff", *[
        c for c in stream.columns if c not in ("inn", "DT", "cutoff")])
