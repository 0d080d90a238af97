"""Retail sales analytics on Spark.

Consolidates yearly sales shards, prices every line from the product table,
and reports revenue, cost and profit by period, category, region, product and
customer, plus customer activity and a dashboard feed. Every report is a
function from :class:`~spokewise.sources.RetailTables` to a lazy DataFrame.
"""

from spokewise.sources import RetailTables, load_tables

__all__ = ["RetailTables", "load_tables"]
