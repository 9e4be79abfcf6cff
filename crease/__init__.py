"""crease: a Spark-native cricket data warehouse.

Raw ball-by-ball feeds, match headers, standings and stadium records are
cleaned, keyed and turned into a small dimensional warehouse (venues,
points_table, matches, deliveries, players and the player_stats fact), plus
the reports, data-quality checks, incremental and streaming jobs built on
top of it. Every step is a DataFrame transformation, so the same code runs
on a laptop or a cluster.
"""

from crease.plans.warehouse import RawTables, Warehouse

__all__ = ["RawTables", "Warehouse"]
