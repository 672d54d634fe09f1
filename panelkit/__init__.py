"""Indicator-panel analytics on Spark.

The library loads wide statistical files into a star schema of entities,
periods and indicators, and compares every entity with its peer group over
time: peer means, gaps, rebased indices, growth rates, direction-aware
rankings, nearest peers and the data behind report cards.

Every operator is a function from DataFrames to a DataFrame built on Spark's
own expressions, so the same code runs on a laptop and on a cluster.
"""

from panelkit.sources.tables import PanelTables, load_tables

__all__ = ["PanelTables", "load_tables"]
