"""Running totals: the mean of any span of years from two entries of a series.

A series' non-missing values are summed up year by year once. The total of a
window is then the difference between its last entry and the one before its
first year, so ranks and comparisons over any window never go back to the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import as_double, mean_of
from panelkit.operators.panel import member_rows

#: Decimal type of a total: room for 10^10 values of the largest magnitude.
TOTAL_TYPE = "decimal(22,3)"


def summed_up(rows: DataFrame, series: list[str]) -> DataFrame:
    """Sums of ``total``, ``n`` and ``n_rows`` up to and including each row's period.

    ``rows`` has one row per period of a series: ``total``, ``n`` (values in it)
    and ``n_rows`` (rows, with or without value).
    """
    w = Window.partitionBy(*series).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        *series, "period", F.coalesce(F.sum("total").over(w), F.lit(0)).cast(TOTAL_TYPE).alias("total"),
        F.sum("n").over(w).alias("n"), F.sum("n_rows").over(w).alias("n_rows"),
        F.coalesce("total", F.lit(0)).cast(TOTAL_TYPE).alias("own_total"), F.col("n").alias("own_n"))


def running_totals(rows: DataFrame, series: list[str]) -> DataFrame:
    """One row per series with ``steps``: the sums of ``summed_up``, an entry per period, in order."""
    step = F.struct("period", "total", "n", "n_rows")
    return summed_up(rows, series).groupBy(*series).agg(F.array_sort(F.collect_list(step)).alias("steps"))


def entity_rows(pnl: DataFrame) -> DataFrame:
    """The panel as rows for ``summed_up``, with the other columns it has."""
    return pnl.select("*", F.col("value").alias("total"), F.col("value").isNotNull().cast("bigint").alias("n"),
                      F.lit(1).cast("bigint").alias("n_rows"))


def area_rows(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """Yearly totals of the members of every area, as rows for ``summed_up``."""
    v = F.col("value")
    return member_rows(pnl, entities).groupBy("area", "indicator", "period").agg(
        F.sum(v).alias("total"), F.count(v).alias("n"), F.count(F.lit(1)).alias("n_rows"))


def in_window(steps: Column, start: Column, end: Column) -> Column:
    """Struct of ``total``, ``n`` and ``n_rows`` between two periods, both included."""
    last = F.get(F.reverse(F.filter(steps, lambda s: s["period"] <= end)), F.lit(0))
    before = F.get(F.reverse(F.filter(steps, lambda s: s["period"] < start)), F.lit(0))
    part = lambda name: (F.coalesce(last[name], F.lit(0)) - F.coalesce(before[name], F.lit(0)))
    return F.struct(part("total").cast(TOTAL_TYPE).alias("total"), part("n").alias("n"), part("n_rows").alias("n_rows"))


def observed_periods(steps: Column) -> Column:
    """Periods of the entries that add a value."""
    before = lambda i: F.coalesce(F.get(steps, i - 1)["n"], F.lit(0))
    return F.transform(F.filter(steps, lambda s, i: s["n"] > before(i)), lambda s: s["period"])


def all_windows(df: DataFrame, periods: str) -> DataFrame:
    """A row for every start and end among ``periods``, equal or rising, in place of that column."""
    starts = df.withColumn("start_period", F.explode(periods))
    ends = F.filter(periods, lambda p: p >= F.col("start_period"))
    return starts.withColumn("end_period", F.explode(ends)).drop(periods)


def peer_means_any_selection(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """Pooled peer mean of every area (and all together), indicator and window of observed years.

    A window that begins or ends in a year without values has the mean of the
    longest listed window inside it. The number of rows follows the areas,
    indicators and years, not the members.
    """
    sets = [["area", "indicator", "period"], ["indicator", "period"]]
    rows = area_rows(pnl, entities).groupingSets(sets, "area", "indicator", "period").agg(
        *[F.sum(c).alias(c) for c in ("total", "n", "n_rows")])
    totals = running_totals(rows, ["area", "indicator"]).withColumn("periods", observed_periods(F.col("steps")))
    windows = all_windows(totals, "periods").withColumn(
        "sums", in_window(F.col("steps"), F.col("start_period"), F.col("end_period")))
    return windows.select("area", "indicator", "start_period", "end_period",
                          as_double(mean_of(F.col("sums.total"), F.col("sums.n"))).alias("peer_mean"),
                          F.col("sums.n").alias("n_values"))


def gap_by_choice_of_years(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """Whether a member stands above or below its peers whatever years are compared, and its extreme windows.

    A member's windows start and end in years in which it has a value. Each gap
    is the member's mean less the pooled mean of its area over the same years,
    to 6 decimals. The lowest and highest are the earliest such windows.
    """
    own = summed_up(entity_rows(member_rows(pnl, entities)), ["entity", "area", "indicator"]).where("own_n > 0")
    peers = summed_up(area_rows(pnl, entities), ["area", "indicator"]).select(
        "area", "indicator", "period", *[F.col(c).alias(f"peer_{c}") for c in ("total", "n", "own_total", "own_n")])
    years = F.array_sort(F.collect_list(F.struct(
        "period", "total", "n", "own_total", "own_n", "peer_total", "peer_n", "peer_own_total", "peer_own_n")))
    series = own.join(peers, ["area", "indicator", "period"]).groupBy("entity", "area", "indicator").agg(years.alias("years"))

    # Every window stays inside its series' row: a few hundred at most, as there are that many pairs of years.
    def mean(first: Column, last: Column, who: str) -> Column:
        inside = lambda c: last[who + c] - first[who + c] + first[f"{who}own_{c}"]
        return mean_of(inside("total"), inside("n"))

    gap = lambda s, e: F.round(mean(s, e, "") - mean(s, e, "peer_"), 6).cast("decimal(20,6)")
    # Exact decimals are slow, so they only decide what floating point leaves open: gaps around 0 and the extremes.
    ends = F.transform("years", lambda y: F.struct(*[c.cast("double").alias(name) for who in ("", "peer_") for name, c in (
        (f"{who}t1", y[f"{who}total"]), (f"{who}t0", y[f"{who}total"] - y[f"{who}own_total"]),
        (f"{who}n1", y[f"{who}n"]), (f"{who}n0", y[f"{who}n"] - y[f"{who}own_n"]))]))
    about = lambda s, e: (e["t1"] - s["t0"]) / (e["n1"] - s["n0"]) - (e["peer_t1"] - s["peer_t0"]) / (e["peer_n1"] - s["peer_n0"])
    size = F.array_max(F.transform("ends", lambda y: F.greatest(*[F.abs(y[c]) for c in ("t1", "t0", "peer_t1", "peer_t0")])))
    windows = F.flatten(F.transform("ends", lambda s, i: F.transform(
        F.slice("ends", i + 1, F.size("ends")), lambda e, j: F.struct(about(s, e).alias("gap"), i.alias("i"), (i + j).alias("j")))))
    found = series.withColumn("ends", ends).select(
        "entity", "area", "indicator", "years", windows.alias("windows"), (size * 1e-12 + 2e-6).alias("error"))
    # One array, so that Spark computes the bounds once a row and not once a window.
    found = found.withColumn("bounds", F.array(
        F.col("error"), F.array_min("windows")["gap"] + 2 * F.col("error"), F.array_max("windows")["gap"] - 2 * F.col("error")))
    error, low, high = (F.get("bounds", F.lit(i)) for i in range(3))

    def exact(keep) -> Column:
        return F.transform(F.filter("windows", lambda w: keep(w["gap"])), lambda w: F.struct(
            gap(F.get("years", w["i"]), F.get("years", w["j"])).alias("gap"),
            F.get("years", w["i"])["period"].alias("start"), F.get("years", w["j"])["period"].alias("end")))

    found = found.select(
        "*", exact(lambda g: F.abs(g) <= error).alias("level"), exact(lambda g: g <= low).alias("lowest"),
        exact(lambda g: g >= high).alias("highest"))
    count = lambda windows, keep: F.size(F.filter(windows, lambda w: keep(w["gap"]))).cast("bigint")
    above = count("windows", lambda g: g > error) + count("level", lambda g: g > 0)
    below = count("windows", lambda g: g < -error) + count("level", lambda g: g < 0)
    n = F.size("windows").cast("bigint")
    lowest = F.array_min("lowest")
    highest = F.array_min(F.transform("highest", lambda w: F.struct((-w["gap"]).alias("gap"), w["start"].alias("start"), w["end"].alias("end"))))
    return found.select("entity", "area", "indicator", n.alias("n_windows"), above.alias("n_above"), below.alias("n_below"),
                        lowest.alias("low"), highest.alias("high")).select(
        "entity", "area", "indicator", "n_windows", "n_above", "n_below",
        F.when(F.col("n_above") == F.col("n_windows"), "above").when(F.col("n_below") == F.col("n_windows"), "below")
        .otherwise("depends").alias("position"),
        as_double(F.col("low.gap")).alias("lowest_gap"), F.col("low.start").alias("lowest_start"), F.col("low.end").alias("lowest_end"),
        as_double(-F.col("high.gap")).alias("highest_gap"), F.col("high.start").alias("highest_start"),
        F.col("high.end").alias("highest_end"))
