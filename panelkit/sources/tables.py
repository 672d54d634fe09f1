"""Access to the panel's stored tables.

Every table is read lazily from Parquet, so Catalyst prunes columns and
pushes filters into the scan of whichever columns an operator touches.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "geo_units",
    "indicator_specs",
    "caption_rules",
    "stat_files",
    "stat_lines",
    "indicator_values",
    "report_requests",
)


@dataclass
class PanelTables:
    """Lazy handles on the tables of one panel folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = os.path.join(self.root, f"{name}.parquet")
            self._cache[name] = self.spark.read.parquet(path)
        return self._cache[name]

    @property
    def geo_units(self) -> DataFrame:
        return self.table("geo_units")

    @property
    def indicator_specs(self) -> DataFrame:
        return self.table("indicator_specs")

    @property
    def caption_rules(self) -> DataFrame:
        return self.table("caption_rules")

    @property
    def stat_files(self) -> DataFrame:
        return self.table("stat_files")

    @property
    def stat_lines(self) -> DataFrame:
        return self.table("stat_lines")

    @property
    def indicator_values(self) -> DataFrame:
        return self.table("indicator_values")

    @property
    def report_requests(self) -> DataFrame:
        return self.table("report_requests")


def load_tables(spark: SparkSession, root: str) -> PanelTables:
    """Handles on the Parquet tables stored under ``root``."""
    return PanelTables(spark, root)
