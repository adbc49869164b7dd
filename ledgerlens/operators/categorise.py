"""Categorising ledger rows into the daily cash-flow measures.

A ledger row falls in a measure when some rule for that measure matches it:
same side (``C`` credit, ``D`` debit), a NULL rule type code or one equal to
the payment type's trimmed code, and a NULL keyword or one contained in the
lower-cased payment purpose.  Rules overlap, so a row can count in several
measures, but only once in each.

The rules are data.  They are read from their table at run time and turned
into one boolean Spark expression per measure; the day's value of each
measure is then ``sum(when(matches, amount))`` in a single
``groupBy(inn, DT)``.  The rule table is a small control table (its size is
checked before it is read), and compiling it keeps every ledger row inside
whole-stage code generation: no per-rule join, no row explosion, and the
partial aggregation collapses a heavy merchant's postings before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import DAILY_MEASURES

# Largest rule table accepted; the rules are compiled into expressions.
MAX_RULES = 10_000


def load_rules(flow_rules: DataFrame, max_rules: int = MAX_RULES) -> list[dict]:
    """Read the (small) rule table, refusing one larger than ``max_rules``."""
    rows = (flow_rules.select("rule_id", "measure", "side", "type_code", "keyword")
            .limit(max_rules + 1).collect())
    if len(rows) > max_rules:
        raise ValueError(f"more than {max_rules} flow rules; refusing to compile them")
    return [r.asDict() for r in sorted(rows, key=lambda r: r["rule_id"])]


def rule_predicate(rule: dict, side: Column, type_codes: Column, purpose_lower: Column) -> Column:
    """Boolean expression: does a ledger row match ``rule``?"""
    cond = side == F.lit(rule["side"])
    if rule["type_code"] is not None:
        cond = cond & F.coalesce(F.array_contains(type_codes, F.lit(rule["type_code"])), F.lit(False))
    if rule["keyword"] is not None:
        cond = cond & F.coalesce(purpose_lower.contains(F.lit(rule["keyword"])), F.lit(False))
    return cond


def measure_predicates(rules: Iterable[dict], side: Column, type_codes: Column,
                       purpose_lower: Column,
                       measures: tuple[str, ...] = DAILY_MEASURES) -> dict[str, Column]:
    """One predicate per measure: the OR of its rules (false when it has none)."""
    preds: dict[str, Column] = {m: F.lit(False) for m in measures}
    for rule in rules:
        m = rule["measure"]
        if m not in preds:
            raise ValueError(f"rule {rule['rule_id']} names unknown measure {m!r}")
        preds[m] = preds[m] | rule_predicate(rule, side, type_codes, purpose_lower)
    return preds


def daily_flows(ledger: DataFrame, rules: list[dict],
                measures: tuple[str, ...] = DAILY_MEASURES) -> DataFrame:
    """Per company and payment day, the sum of each measure's amounts.

    ``ledger`` needs ``inn``, ``is_debit``, ``purpose``, ``amount``,
    ``posted_at`` and ``type_codes`` (the payment type's trimmed codes, NULL
    for an unknown type).  Each measure is the sum of non-NULL amounts of the
    rows it matches, 0 when none; ``cutoff`` is the last day of the month.
    """
    # Side and lower-cased purpose are computed once per row, not once per rule.
    rows = ledger.select(
        "inn", "amount", "type_codes",
        F.to_date("posted_at").alias("DT"),
        F.when(F.col("is_debit"), F.lit("D")).otherwise(F.lit("C")).alias("_side"),
        F.lower(F.col("purpose")).alias("_purpose"))
    preds = measure_predicates(rules, F.col("_side"), F.col("type_codes"), F.col("_purpose"),
                               measures)
    amount = F.col("amount")
    zero = F.lit(0).cast("decimal(28,2)")
    aggs = [F.coalesce(F.sum(F.when(p, amount)), zero).cast("decimal(28,2)").alias(m)
            for m, p in preds.items()]
    return (rows.groupBy("inn", "DT")
            .agg(*aggs)
            .withColumn("cutoff", F.last_day("DT"))
            .select("inn", "DT", "cutoff", *measures))


def with_matched_rules(ledger: DataFrame, flow_rules: DataFrame) -> DataFrame:
    """``ledger`` with its ``side`` and the ``rules`` that match each row, as an array of the rules' structs.

    The rules stay data: one array per side meets every row, whatever their
    number, and no row is repeated.  ``ledger`` needs ``is_debit``,
    ``type_codes`` and ``purpose``.  A row that no rule matches has an empty array.
    """
    by_side = flow_rules.groupBy("side").agg(F.collect_list(F.struct("rule_id", "measure", "type_code", "keyword")).alias("_rules"))
    rows = ledger.withColumns({"side": F.when(F.col("is_debit"), F.lit("D")).otherwise(F.lit("C")), "_purpose": F.lower("purpose")})

    def matches(rule: Column) -> Column:
        typed = rule["type_code"].isNull() | F.coalesce(F.array_contains("type_codes", rule["type_code"]), F.lit(False))
        return typed & (rule["keyword"].isNull() | F.coalesce(F.col("_purpose").contains(rule["keyword"]), F.lit(False)))

    none = F.array().cast("array<struct<rule_id:int,measure:string,type_code:string,keyword:string>>")
    return (rows.join(by_side, "side", "left").withColumn("rules", F.coalesce(F.filter("_rules", matches), none))
            .drop("_rules", "_purpose"))


def is_specific(rule: Column) -> Column:
    """Whether a rule looks at more than the side of an entry."""
    return rule["type_code"].isNotNull() | rule["keyword"].isNotNull()
