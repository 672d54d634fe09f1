"""Per-series trends: changes, rebased indices, growth rates and coverage.

A series is one (entity, indicator). It holds at most one row per period,
so every per-series window or aggregation works on a small, bounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import DIFF_TYPE, as_double, mean_of, round_ratio, unscaled

SERIES = ["entity", "indicator"]


def period_change(pnl: DataFrame) -> DataFrame:
    """Value minus the value of the series' previous row, even across gaps."""
    w = Window.partitionBy(*SERIES).orderBy("period")
    return pnl.select(
        "entity", "indicator", "period", "value",
        (F.col("value") - F.lag("value").over(w)).cast(DIFF_TYPE).alias("yoy_change"),
    )


def _percent_change(start, end):
    """(end - start) / start * 100, unrounded; NULL on a NULL or zero start."""
    ratio = F.try_divide((end - start) * F.lit(100), start)
    return F.when(start != 0, as_double(ratio))


def _endpoint_frame(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct("period", "value"))
    last = F.max(F.struct("period", "value"))
    return rows.groupBy(*SERIES).agg(first.alias("f"), last.alias("l")).select(
        *SERIES,
        F.col("f.period").alias("first_period"),
        F.col("l.period").alias("last_period"),
        F.col("f.value").alias("start_value"),
        F.col("l.value").alias("end_value"),
    )


def change_over_period(pnl: DataFrame, observed: bool = False) -> DataFrame:
    """Start and end of each series and the change between them.

    With ``observed`` the endpoints are the first and last non-NULL values;
    otherwise the first and last rows, whatever their value.
    """
    rows = pnl.where(F.col("value").isNotNull()) if observed else pnl
    ends = _endpoint_frame(rows)
    s, e = F.col("start_value"), F.col("end_value")
    return ends.select(
        "entity", "indicator", "first_period", "last_period", "start_value", "end_value",
        (e - s).cast(DIFF_TYPE).alias("absolute_change"),
        _percent_change(s, e).alias("percent_change"),
    )


def rebase_index(pnl: DataFrame, base_period: int = 2013) -> DataFrame:
    """Every series with a usable base rebased to ``base_period`` = 100.

    A series needs a non-NULL, non-zero value at the base period; negative
    bases are allowed. The index is rounded half away from zero to two
    decimals from the exact quotient.
    """
    w = Window.partitionBy(*SERIES)
    base = F.max(F.when(F.col("period") == base_period, F.col("value"))).over(w)
    with_base = pnl.select("*", base.alias("base_value")).where(
        F.col("base_value").isNotNull() & (F.col("base_value") != 0))
    index = round_ratio(unscaled(F.col("value")), unscaled(F.col("base_value")), 100, 2)
    return with_base.select(
        "entity", "indicator", "period", "value", "base_value",
        index.cast("decimal(18,2)").alias("trend_index"),
    )


def cagr(pnl: DataFrame) -> DataFrame:
    """Compound annual growth rate between the first and last observed values.

    Series with no observed value, one observed period or a start <= 0 give
    no row. An end of 0 gives -100; a negative end gives NULL.
    """
    ends = _endpoint_frame(pnl.where(F.col("value").isNotNull()))
    periods = F.col("last_period") - F.col("first_period")
    s, e = F.col("start_value"), F.col("end_value")
    growth = F.pow(as_double(e) / as_double(s), F.lit(1.0) / periods.cast("double"))
    rate = F.round((growth - F.lit(1.0)) * F.lit(100.0), 2)
    return ends.where((periods > 0) & (s > 0)).select(
        "entity", "indicator", "first_period", "last_period", "start_value", "end_value",
        periods.cast("int").alias("periods"),
        F.when(e >= 0, rate).alias("cagr_percent"),
    )


def series_coverage(pnl: DataFrame) -> DataFrame:
    """Span, row and value counts and inner gaps of each series."""
    return pnl.groupBy(*SERIES).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("value").cast("bigint").alias("n_values"),
    ).withColumn(
        "n_gap_periods",
        (F.col("last_period") - F.col("first_period") + 1 - F.col("n_rows")).cast("int"),
    )


def entity_mean_exact(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact mean (decimal), value and row counts per ``keys``."""
    v = F.col("value")
    return rows.groupBy(*keys).agg(
        F.sum(v).alias("total"),
        F.count(v).cast("bigint").alias("n_values"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    ).withColumn("mean_exact", mean_of(F.col("total"), F.col("n_values")))


def entity_mean(pnl: DataFrame) -> DataFrame:
    """Mean value per entity and indicator over all periods."""
    return entity_mean_exact(pnl, SERIES).select(
        *SERIES, as_double(F.col("mean_exact")).alias("mean_value"), "n_values", "n_rows")
