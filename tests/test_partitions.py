"""Tasks keep their size when a table grows."""

from decimal import Decimal

import pytest

from panelkit.operators import compare, panel
from panelkit.sources import sinks
from tests.small_panel import ENTITIES, ENTITY_SCHEMA, VALUE_SCHEMA


@pytest.fixture
def entities(spark):
    return spark.createDataFrame(ENTITIES, ENTITY_SCHEMA)


def facts(spark, n: int):
    """Made-up facts of ``n`` entities."""
    return spark.range(n).selectExpr("concat('E', id) AS entity", "2020 AS period", "'GHG_PC' AS indicator",
                                     "CAST(id AS decimal(12,3)) AS value")


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(panel, "ROWS_PER_TASK", 10)
    indicators = spark.createDataFrame([("GHG_PC",)], "indicator string")
    rows = facts(spark, 10 * (least + 5))
    assert panel.panel(rows, indicators).rdd.getNumPartitions() == least + 5
    assert panel.panel(rows.limit(10), indicators).rdd.getNumPartitions() == least


def test_gaps_are_dealt_out_by_the_number_of_entities(spark, entities, monkeypatch):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(panel, "VALUES_PER_ENTITY", least + 1)
    monkeypatch.setattr(panel, "ROWS_PER_TASK", 1)
    # Made-up values.
    values = spark.createDataFrame([(e[0], 2020 + i % 2, "GHG_PC", Decimal(i)) for i, e in enumerate(ENTITIES)], VALUE_SCHEMA)
    gaps = compare.member_gaps(values, entities)
    assert gaps.rdd.getNumPartitions() == entities.count() * (least + 1)


def test_merged_facts_are_dealt_out_by_the_number_of_entities(spark, entities, monkeypatch):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(panel, "VALUES_PER_ENTITY", least + 1)
    monkeypatch.setattr(panel, "ROWS_PER_TASK", 1)
    merged = sinks.merge_facts(facts(spark, 5), facts(spark, 3), entities)
    assert merged.rdd.getNumPartitions() == entities.count() * (least + 1)
    assert sorted((r.entity, r.source) for r in merged.collect()) == [
        ("E0", "file"), ("E1", "file"), ("E2", "file"), ("E3", "table"), ("E4", "table")]
