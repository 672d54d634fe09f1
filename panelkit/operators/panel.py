"""The panel: one typed value per entity, period and indicator, and its dimensions.

A *series* is one (entity, indicator); a *cross-section* is one
(area, period, indicator). Missing values stay NULL and keep their row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import VALUE_TYPE, key_value

KEY = ["entity", "period", "indicator"]
#: Rows that one task groups or sorts; they take a few hundred MB of its memory.
ROWS_PER_TASK = 1_000_000
#: Stored values of one entity, roughly: their number follows the indicators and years, not the entities.
VALUES_PER_ENTITY = 250


class DuplicateKeyError(ValueError):
    """A dimension or fact table holds a key more than once."""


def deal(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Deal ``rows``, about ``n_rows`` of them, out by ``keys`` to tasks that hold them in memory.

    There are at least as many partitions as the session sets for shuffles, and
    more for more rows. Their number is fixed: rows take a few bytes each when
    shuffled, but some hundred while they are grouped or sorted, so partitions
    merged by their shuffled size would not fit in a task's memory.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def deal_panel(rows: DataFrame, entities: DataFrame, *keys: str) -> DataFrame:
    """``deal`` for a row per value of these entities."""
    return deal(rows, VALUES_PER_ENTITY * entities.count(), *keys)


def panel(values: DataFrame, indicators: DataFrame,
          entities: DataFrame | None = None) -> DataFrame:
    """One row per (entity, period, indicator) of the stored facts.

    Rows with a NULL key part or an indicator unknown to ``indicators`` are
    dropped; with ``entities`` given, so are entities unknown to it. Codes
    match exactly. Identical copies of a key count once; copies with
    different values give one row with a NULL value.

    Rows are dealt out by entity once, as they are read. Everything that is
    computed per series, and joins with the entities, then stays in place.
    ``values`` are counted first, so that a task's share doesn't grow with them.
    """
    rows = values.select("entity", "period", "indicator", "value").where(
        F.col("entity").isNotNull() & F.col("period").isNotNull()
        & F.col("indicator").isNotNull()
    )
    rows = rows.join(indicators.select("indicator"), "indicator", "left_semi")
    if entities is not None:
        rows = rows.join(entities.select("entity"), "entity", "left_semi")
    return deal(rows, values.count(), "entity").groupBy(*KEY).agg(key_value("value").alias("value"))


def members(entities: DataFrame) -> DataFrame:
    """Peer-group members: ``is_member`` true, ``is_aggregate`` not true, an area."""
    return entities.where(
        (F.col("is_member") == F.lit(True))
        & F.coalesce(~F.col("is_aggregate"), F.lit(True))
        & F.col("area").isNotNull()
    ).select("entity", "area")


def aggregates(entities: DataFrame) -> DataFrame:
    """Published aggregate entities of each area."""
    return entities.where(
        (F.col("is_aggregate") == F.lit(True)) & F.col("area").isNotNull()
    ).select(F.col("entity").alias("aggregate"), "area")


def member_rows(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """Panel rows of members, with their area.

    The panel is dealt out by entity, so members are sent to their rows. Their
    number grows with the data: no task, nor the driver, ever holds all of them.
    """
    return pnl.join(members(entities).hint("shuffle_hash"), "entity")


def with_direction(df: DataFrame, indicators: DataFrame,
                   require: bool = False) -> DataFrame:
    """Add ``higher_is_better`` from the indicator dimension."""
    ind = indicators.select("indicator", "higher_is_better")
    if require:
        ind = ind.where(F.col("higher_is_better").isNotNull())
    return df.join(ind, "indicator")


def _fail_on_repeats(df: DataFrame, key: str, what: str) -> None:
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        codes = ", ".join(repr(r[key]) for r in repeated)
        raise DuplicateKeyError(f"{what} code repeated: {codes}")


def entity_dimension(geo_units: DataFrame, check: bool = True) -> DataFrame:
    """The keyed entity dimension; NULL flags read as false.

    Raises ``DuplicateKeyError`` if an entity code appears twice.
    """
    if check:
        _fail_on_repeats(geo_units, "entity", "entity")
    return geo_units.select(
        "entity",
        "entity_name",
        F.coalesce(F.col("is_member"), F.lit(False)).alias("is_member"),
        F.coalesce(F.col("is_aggregate"), F.lit(False)).alias("is_aggregate"),
        "area",
    )


def clean_label(label: Column, name: Column) -> Column:
    """Display label: quotes removed, outer blanks trimmed, else the name."""
    cleaned = F.trim(F.regexp_replace(label, '"', ""))
    return F.when(cleaned.isNull() | (cleaned == ""), name).otherwise(cleaned)


def direction_text(higher_is_better: Column) -> Column:
    return (
        F.when(higher_is_better == F.lit(False), F.lit("lower value = better"))
        .when(higher_is_better == F.lit(True), F.lit("higher value = better"))
    )


def indicator_dimension(specs: DataFrame, check: bool = True) -> DataFrame:
    """The keyed indicator dimension with display label and direction text.

    Raises ``DuplicateKeyError`` if an indicator code appears twice.
    """
    if check:
        _fail_on_repeats(specs, "indicator", "indicator")
    return specs.select(
        "indicator",
        "indicator_name",
        "unit",
        "short_unit",
        "gap_unit",
        "higher_is_better",
        clean_label(F.col("label"), F.col("indicator_name")).alias("label"),
        direction_text(F.col("higher_is_better")).alias("direction_text"),
    )


def validate_facts(values: DataFrame, entities: DataFrame,
                   indicators: DataFrame) -> DataFrame:
    """Every key problem of the stored facts, one row per key and problem.

    Problems: ``null_key``, ``unknown_entity``, ``unknown_indicator``,
    ``repeated_row`` (two or more identical rows) and ``conflict`` (two or
    more distinct values, NULL counting as a value).
    """
    v = F.col("value")
    groups = values.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_nonnull"),
        F.count_distinct(v).alias("n_distinct"),
    )
    known_e = entities.select("entity").withColumn("_known_entity", F.lit(True))
    known_i = indicators.select("indicator").withColumn("_known_indicator", F.lit(True))
    g = groups.join(known_e, "entity", "left").join(known_i, "indicator", "left")
    has_null_value = F.col("n_nonnull") < F.col("n_rows")
    distinct_values = F.col("n_distinct") + F.when(has_null_value, 1).otherwise(0)
    problems = F.array(
        F.when(F.col("entity").isNull() | F.col("period").isNull()
               | F.col("indicator").isNull(), F.lit("null_key")),
        F.when(F.col("entity").isNotNull() & F.col("_known_entity").isNull(),
               F.lit("unknown_entity")),
        F.when(F.col("indicator").isNotNull() & F.col("_known_indicator").isNull(),
               F.lit("unknown_indicator")),
        F.when((F.col("n_rows") >= 2) & (distinct_values == 1), F.lit("repeated_row")),
        F.when(distinct_values >= 2, F.lit("conflict")),
    )
    return (
        g.select(*KEY, "n_rows", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
        .select(*KEY, "problem", F.col("n_rows").cast("bigint"))
    )


def flat_panel(values: DataFrame, entities: DataFrame,
               indicators: DataFrame) -> DataFrame:
    """Report-ready facts with both dimensions' attributes (inner on both)."""
    pnl = panel(values, indicators, entities)
    return (
        pnl.join(entities.select("entity", "entity_name", "is_member", "is_aggregate"),
                 "entity")
        .join(indicators.select("indicator", "indicator_name", "unit"), "indicator")
        .select("entity", "entity_name", "is_member", "is_aggregate", "period",
                "indicator", "indicator_name", "unit",
                F.col("value").cast(VALUE_TYPE).alias("value"))
    )
