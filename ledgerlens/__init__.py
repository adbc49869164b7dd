"""ledgerlens: rolling company-month cash-flow features on Spark.

The package turns a bank's corporate ledger into per-company daily cash
flows, rolls them up by month and computes rolling sums, means, counts,
ratios, trends and variation over calendar-month horizons, up to a
published 215-column feature report.  Everything is expressed with Spark
DataFrame operations so Catalyst plans it and the cluster runs it.
"""
