"""Episodes of enforcement orders, kept up to date while postings arrive.

Orders against a company belong to one episode as long as each comes at most
35 days after the one before.  An order that arrives late can extend an episode
or join two into one.  The stream therefore keeps each company's episodes as
state and puts out all of them whenever one changes, so the result table
replaces the old ones together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.categorise import with_matched_rules
from ..operators.ledger import payment_type_codes
from ..sources.sinks import run_path
from ..sources.tables import read_table, table_path
from .changelog import ChangelogTable
from .turnover import LATE_TOLERANCE, event_time, ledger_owners, postings_stream, run_to_table, with_owners

MEASURE = "ispoln"
GAP_MICROS = 35 * 24 * 3600 * 10 ** 6


def joined_episodes(episodes: list[tuple[int, int, int, int]], gap: int = GAP_MICROS) -> list[tuple[int, int, int, int]]:
    """Episodes (first, last, orders, amount) with those at most ``gap`` apart joined into one."""
    out: list[tuple[int, int, int, int]] = []
    for first, last, orders, amount in sorted(episodes):
        if out and first - out[-1][1] <= gap:
            before = out.pop()
            first, last, orders, amount = before[0], max(before[1], last), before[2] + orders, before[3] + amount
        out.append((first, last, orders, amount))
    return out


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    episodes = [tuple(map(int, e)) for e in zip(*state.get, strict=True)] if state.exists else []
    for batch in batches:
        # Joining after every batch keeps only the episodes, however many orders arrive.
        episodes = joined_episodes(episodes + [(at, at, 1, int(cents)) for at, cents in zip(batch["at"], batch["cents"], strict=True)])
    columns = [list(c) for c in zip(*episodes, strict=True)]
    columns[3] = [str(c) for c in columns[3]]
    state.update(tuple(columns))
    yield pd.DataFrame({"inn": [key[0]], "first": [columns[0]], "last": [columns[1]], "orders": [columns[2]], "cents": [columns[3]]})


def episode_stream(spark: SparkSession, base_dir: str, postings: DataFrame) -> DataFrame:
    """Each company's episodes as lists, put out anew whenever an order arrives.

    A posting counts once, however often it is delivered.
    """
    rules = read_table(spark, base_dir, "flow_rules").where(F.col("measure") == MEASURE)
    payments = read_table(spark, base_dir, "payments").select("payment_id", "purpose", "amount", "payment_type_id")
    unique = (postings.select("posting_id", "ledger_id", "payment_id", "is_debit", event_time("booked_at").alias("event_time"))
              .withWatermark("event_time", LATE_TOLERANCE).dropDuplicates(["posting_id", "event_time"]))
    ledger = (with_owners(unique, ledger_owners(spark, base_dir)).join(payments, "payment_id")
              .join(payment_type_codes(read_table(spark, base_dir, "payment_types")), "payment_type_id", "left"))
    orders = with_matched_rules(ledger, rules).where(F.size("rules") > 0).select(
        "inn", F.unix_micros("event_time").alias("at"), (F.coalesce("amount", F.lit(0)) * 100).cast("bigint").alias("cents"))
    lists = "first array<bigint>, last array<bigint>, orders array<bigint>, cents array<string>"
    return orders.groupBy("inn").applyInPandasWithState(_update, f"inn string, {lists}", lists, "update", GroupStateTimeout.NoTimeout)


def enforcement_episodes(spark: SparkSession, base_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over the postings table and return every company's current episodes.

    ``root`` holds the checkpoint and the result table; a second run with the
    same ``root`` resumes where the first stopped.  Without it every run starts afresh.
    """
    root = root or run_path(spark, "streams", "enforcement_episodes")
    table = ChangelogTable(os.path.join(root, "table"), ["inn"])
    stream = episode_stream(spark, base_dir, postings_stream(spark, table_path(base_dir, "postings"), files_per_batch))
    run_to_table(stream, table, os.path.join(root, "checkpoint"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def at(micros: str) -> Column:
        return F.timestamp_add("MICROSECOND", F.col(micros), epoch)

    return (table.read(spark).select("inn", F.explode(F.arrays_zip("first", "last", "orders", "cents")).alias("e")).select("inn", "e.*")
            .select("inn", at("first").alias("first_order"), at("last").alias("last_order"), "orders",
                    (F.col("cents").cast("decimal(28,0)") / 100).cast("decimal(28,2)").alias("amount")))
