"""Which income pays for which expense, oldest income first.

All income of an account lies end to end on one line, and so do the expenses
it pays for.  Where both lines are cut, a piece of money begins that came in
with one payment and went out with one other.  Running values across tasks
place the cuts, so an account with a large share of all payments is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranks import greatest_before, running_totals, sorted_parts


def spent_income(flows: DataFrame, account: str) -> DataFrame:
    """Pieces of income that were spent: ``account``, ``came_at``, ``went_at`` and ``amount``.

    ``flows`` has one row for each account and moment ``at``, with the money
    that ``came`` and ``went`` then (0 if none); money that comes in can be
    spent at the same moment.  What an expense lacks has no source, and later
    income doesn't make up for it.
    """
    flows = running_totals(sorted_parts(flows, account, "at"), account, "at", "came", "went").withColumn("lacking", F.col("went_upto") - F.col("came_upto"))
    flows = greatest_before(flows, account, "at", "lacking")
    unsourced_before = F.greatest("lacking_before", F.lit(0))
    unsourced = F.greatest("lacking", "lacking_before", F.lit(0))
    income = F.when(F.col("came") > 0, F.struct((F.col("came_upto") - F.col("came")).alias("begin"), F.col("came_upto").alias("end"), F.lit(True).alias("is_income")))
    expense = F.struct((F.col("went_upto") - F.col("went") - unsourced_before).alias("begin"), (F.col("went_upto") - unsourced).alias("end"), F.lit(False).alias("is_income"))
    lines = flows.select(account, "at", F.explode(F.array_compact(F.array(income, expense))).alias("cut")).select(account, "at", "cut.*").where("begin < end")
    line = F.struct("end", "at")
    cuts = lines.groupBy(account, "begin").agg(F.max(F.when(F.col("is_income"), line)).alias("income"), F.max(F.when(~F.col("is_income"), line)).alias("expense"))
    pieces = greatest_before(cuts, account, "begin", "income", "expense").select(
        account, "begin", F.greatest("income", "income_before").alias("income"), F.greatest("expense", "expense_before").alias("expense"))
    return (pieces.select(account, F.col("income.at").alias("came_at"), F.col("expense.at").alias("went_at"),
                          (F.least("income.end", "expense.end") - F.col("begin")).alias("amount"))
            .where("amount > 0 and came_at is not null and went_at is not null"))
