"""Jobs over a folder of panel tables.

Each function takes a session and the folder holding the Parquet tables and
returns the result as a lazy DataFrame. Jobs that store tables write them
under the session's warehouse folder (``spark.sql.warehouse.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import (
    compare, neighbours, panel, progress, ranking, reports, requests, running, scorecard, trends,
)
from panelkit.session import output_path
from panelkit.sources import headers, history, sinks, wide_files
from panelkit.sources.tables import load_tables


def _panel(t, known_entities: bool = False) -> DataFrame:
    return panel.panel(t.indicator_values, t.indicator_specs,
                       t.geo_units if known_entities else None)


# --- dimensions and stored facts -------------------------------------------

def entity_dimension(spark: SparkSession, root: str) -> DataFrame:
    return panel.entity_dimension(load_tables(spark, root).geo_units)


def indicator_dimension(spark: SparkSession, root: str) -> DataFrame:
    return panel.indicator_dimension(load_tables(spark, root).indicator_specs)


def validate_facts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return panel.validate_facts(t.indicator_values, t.geo_units, t.indicator_specs)


def flat_panel(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return panel.flat_panel(t.indicator_values, t.geo_units, t.indicator_specs)


# --- peer comparisons -------------------------------------------------------

def peer_mean(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return compare.peer_mean(_panel(t), t.geo_units)


def gap_to_peer_mean(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return compare.gap_to_peer_mean(_panel(t), t.geo_units)


def gap_to_aggregate(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return compare.gap_to_aggregate(_panel(t), t.geo_units)


def aggregate_vs_peer_mean(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return compare.aggregate_vs_peer_mean(_panel(t), t.geo_units)


def peer_mean_index(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return compare.peer_mean_index(_panel(t), t.geo_units)


def peer_mean_change(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return compare.peer_mean_change(_panel(t), t.geo_units)


def reporting_counts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return compare.reporting_counts(_panel(t), t.geo_units)


def better_than_peers_count(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return compare.better_than_peers_count(_panel(t), t.geo_units, t.indicator_specs)


def gap_closing_by_area(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return compare.gap_closing_by_area(_panel(t), t.geo_units)


# --- per-series trends -------------------------------------------------------

def period_change(spark: SparkSession, root: str) -> DataFrame:
    return trends.period_change(_panel(load_tables(spark, root)))


def change_over_period(spark: SparkSession, root: str) -> DataFrame:
    return trends.change_over_period(_panel(load_tables(spark, root)))


def change_over_period_observed(spark: SparkSession, root: str) -> DataFrame:
    return trends.change_over_period(_panel(load_tables(spark, root)), observed=True)


def rebase_index(spark: SparkSession, root: str) -> DataFrame:
    return trends.rebase_index(_panel(load_tables(spark, root)))


def cagr(spark: SparkSession, root: str) -> DataFrame:
    return trends.cagr(_panel(load_tables(spark, root)))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return trends.series_coverage(_panel(load_tables(spark, root)))


def entity_mean(spark: SparkSession, root: str) -> DataFrame:
    return trends.entity_mean(_panel(load_tables(spark, root)))


# --- rankings ----------------------------------------------------------------

def directional_rank(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.directional_rank(_panel(t), t.geo_units, t.indicator_specs)


def directional_rank_observed(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.directional_rank(_panel(t), t.geo_units, t.indicator_specs,
                                    observed=True)


def ordered_rank_report(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.ordered_rank_report(_panel(t), t.geo_units, t.indicator_specs)


def dense_rank_entities(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.dense_rank_entities(_panel(t), t.geo_units)


def dense_rank_blank_as_zero(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.dense_rank_entities(_panel(t), t.geo_units, blank_as_zero=True)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.leaderboard(_panel(t), t.geo_units, t.indicator_specs)


def yearly_rankings(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.yearly_rankings(_panel(t), t.geo_units, t.indicator_specs)


def cagr_rank(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.cagr_rank(_panel(t), t.geo_units, t.indicator_specs)


def top_improvers(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.top_improvers(_panel(t), t.geo_units, t.indicator_specs)


def gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.gap_to_leader(_panel(t), t.geo_units, t.indicator_specs)


def area_rankings(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.area_rankings(_panel(t), t.geo_units, t.indicator_specs)


def rank_movement(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.rank_movement(_panel(t), t.geo_units, t.indicator_specs)


def approx_rank_percentile(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.approx_rank_percentile(_panel(t), t.geo_units, t.indicator_specs)


def approx_reporting_counts(spark: SparkSession, root: str) -> DataFrame:
    return ranking.approx_reporting_counts(_panel(load_tables(spark, root)))


# --- dashboard requests ------------------------------------------------------

def _scope(spark: SparkSession, root: str) -> requests.RequestScope:
    t = load_tables(spark, root)
    return requests.RequestScope(t.report_requests, _panel(t), t.geo_units,
                                 t.indicator_specs)


def focus_vs_peers(spark: SparkSession, root: str) -> DataFrame:
    return requests.focus_vs_peers(_scope(spark, root))


def focus_vs_peers_blank_as_zero(spark: SparkSession, root: str) -> DataFrame:
    return requests.focus_vs_peers(_scope(spark, root), blank_as_zero=True)


def pinned_values(spark: SparkSession, root: str) -> DataFrame:
    return requests.pinned_values(_scope(spark, root))


def endpoint_change(spark: SparkSession, root: str) -> DataFrame:
    return requests.endpoint_change(_scope(spark, root))


def request_units(spark: SparkSession, root: str) -> DataFrame:
    return requests.request_units(_scope(spark, root))


def distance_to_focus(spark: SparkSession, root: str) -> DataFrame:
    return requests.distance_to_focus(_scope(spark, root))


def focus_rank(spark: SparkSession, root: str) -> DataFrame:
    return requests.focus_rank(_scope(spark, root))


def nearest_peers(spark: SparkSession, root: str) -> DataFrame:
    return requests.nearest_peers(_scope(spark, root))


def request_ranking_chart(spark: SparkSession, root: str) -> DataFrame:
    return requests.request_ranking_chart(_scope(spark, root))


def request_trend_series(spark: SparkSession, root: str) -> DataFrame:
    return requests.request_trend_series(_scope(spark, root))


def request_leader_gap_series(spark: SparkSession, root: str) -> DataFrame:
    return requests.request_leader_gap_series(_scope(spark, root))


def dashboard_parity_figures(spark: SparkSession, root: str) -> DataFrame:
    return requests.dashboard_parity_figures(_scope(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_summary(_scope(spark, root))


def rank_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.rank_summary(_scope(spark, root))


def gap_labels(spark: SparkSession, root: str) -> DataFrame:
    return reports.gap_labels(_scope(spark, root))


def indicator_captions(spark: SparkSession, root: str) -> DataFrame:
    return reports.indicator_captions(_scope(spark, root),
                                      load_tables(spark, root).caption_rules)


def ranking_insights(spark: SparkSession, root: str) -> DataFrame:
    return reports.ranking_insights(_scope(spark, root))


def trend_insights(spark: SparkSession, root: str) -> DataFrame:
    return reports.trend_insights(_scope(spark, root))


# --- any span of years ------------------------------------------------------------

def peer_means_any_selection(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return running.peer_means_any_selection(_panel(t), t.geo_units)


def gap_by_choice_of_years(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return running.gap_by_choice_of_years(_panel(t), t.geo_units)


# --- wide-file ingestion and stored tables -------------------------------------

def unpivot_wide_lines(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return wide_files.unpivot_wide_lines(t.stat_files, t.stat_lines)


def quarantine_wide_lines(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return wide_files.quarantine_wide_lines(t.stat_files, t.stat_lines)


def loaded_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts the delivered files give, as a lazy frame (nothing written)."""
    t = load_tables(spark, root)
    return wide_files.load_wide_files(t.stat_files, t.stat_lines, t.geo_units,
                                      t.indicator_specs)


def _store_loaded(spark: SparkSession, t, lines: DataFrame, name: str, out: str | None) -> DataFrame:
    sinks.write_table(wide_files.quarantine_wide_lines(t.stat_files, lines),
                      output_path(spark, f"{name}_quarantine", out), partition_by=None,
                      check_key=None)
    facts = wide_files.load_wide_files(t.stat_files, lines, t.geo_units, t.indicator_specs)
    return sinks.write_facts(facts, output_path(spark, f"{name}_facts", out), replace_all=True)


def load_wide_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every delivered file, store the facts and the quarantine, return the facts."""
    t = load_tables(spark, root)
    return _store_loaded(spark, t, t.stat_lines, "loaded", out)


def load_wide_folder(spark: SparkSession, root: str, folder: str, out: str | None = None) -> DataFrame:
    """Load the delivered files that lie in ``folder``, each named by its file_id.

    The manifest in ``root`` gives their datasets and release times. Stores
    the facts and the quarantine and returns the facts.
    """
    lines = wide_files.read_lines(spark, folder).select(
        wide_files.file_name(F.col("path")).try_cast("bigint").alias("file_id"), "line_no", "line")
    return _store_loaded(spark, load_tables(spark, root), lines, "folder", out)


def load_files_by_header(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load files that name their own years, store facts and quarantine, return the facts."""
    t = load_tables(spark, root)
    sinks.write_table(headers.quarantine_by_header(t.stat_files, t.stat_lines),
                      output_path(spark, "by_header_quarantine", out), partition_by=None, check_key=None)
    facts = headers.load_files_by_header(t.stat_files, t.stat_lines, t.geo_units, t.indicator_specs)
    return sinks.write_facts(facts, output_path(spark, "by_header_facts", out), replace_all=True)


def guarded_load(spark: SparkSession, root: str, out: str | None = None, max_bad_share: float = 0.002) -> DataFrame:
    """Load the files but stop those with too many unreadable cells; return what became of each.

    Lines are split once and stored; the counts that decide and the facts both
    come from them, and nothing is written before every file is judged.
    """
    t = load_tables(spark, root)
    good = sinks.materialize(wide_files.good_lines(t.stat_files, t.stat_lines))
    outcomes = sinks.materialize(wide_files.file_outcomes(t.stat_files, t.stat_lines, good, max_bad_share))
    passed = good.join(outcomes.where("outcome = 'loaded'").select("file_id"), "file_id", "left_semi")
    facts = sinks.write_facts(wide_files.newest_facts(wide_files.serve(passed, t.geo_units, t.indicator_specs)),
                              output_path(spark, "guarded_facts", out), replace_all=True)
    return outcomes.join(facts.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_facts")), "file_id", "left") \
        .withColumn("n_facts", F.coalesce("n_facts", F.lit(0)))


def fact_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every value a fact ever had with the time it was current, and return it."""
    t = load_tables(spark, root)
    spans = history.fact_history(t.stat_files, t.stat_lines, t.geo_units, t.indicator_specs)
    stored = sinks.write_table(spans, output_path(spark, "fact_history", out), replace_all=True,
                               check_key=["entity", "period", "indicator", "known_from"])
    return stored.select(*spans.columns)


def gap_as_requested(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    spans = history.line_history(t.stat_files, t.stat_lines, t.geo_units, t.indicator_specs)
    return requests.gap_as_requested(_scope(spark, root), history.value_history(spans))


def flag_summary(spark: SparkSession, root: str) -> DataFrame:
    return wide_files.flag_summary(loaded_facts(spark, root))


def release_revisions(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return wide_files.release_revisions(t.stat_files, t.stat_lines, t.geo_units,
                                        t.indicator_specs)


def late_files(spark: SparkSession, root: str) -> DataFrame:
    return wide_files.late_files(load_tables(spark, root).stat_files)


def clean_facts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return sinks.clean_facts(t.indicator_values, t.geo_units, t.indicator_specs)


def write_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the clean keyed fact table partitioned by indicator and return it."""
    return sinks.write_facts(clean_facts(spark, root), output_path(spark, "facts", out),
                             replace_all=True)


def merge_loaded_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the facts loaded from the files into the stored facts and store the result."""
    merged = sinks.merge_facts(clean_facts(spark, root), loaded_facts(spark, root),
                               load_tables(spark, root).geo_units)
    return sinks.write_facts(merged, output_path(spark, "merged_facts", out), replace_all=True)


def merge_impact(spark: SparkSession, root: str) -> DataFrame:
    """What the delivered files would change in the stored facts; nothing is written."""
    return sinks.merge_impact(clean_facts(spark, root), loaded_facts(spark, root))


def export_wide_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean panel as one wide file per dataset; return the lines written."""
    t = load_tables(spark, root)
    lines = sinks.wide_lines(clean_facts(spark, root), t.indicator_specs, wide_files.PERIODS)
    sinks.write_wide_files(lines, output_path(spark, "wide_export", out), wide_files.PERIODS)
    return lines


# --- nearest peers and peer groups ----------------------------------------------

def nearest_peers_all(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return neighbours.nearest_peers_all(_panel(t), t.geo_units)


def peer_components(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return neighbours.peer_components(_panel(t), t.geo_units)


def peer_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return neighbours.peer_clusters(_panel(t), t.geo_units, t.indicator_specs)


def peer_cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return neighbours.peer_cluster_profiles(_panel(t), t.geo_units, t.indicator_specs)


def every_member_trend_insights(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return progress.every_member_trend_insights(_panel(t), t.geo_units, t.indicator_specs)


def progress_conclusions(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return progress.progress_conclusions(_panel(t), t.geo_units, t.indicator_specs)


def every_member_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return scorecard.every_member_scorecard(_panel(t), t.geo_units, t.indicator_specs)


def every_member_report_cards(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.every_member_report_cards(_panel(t), t.geo_units, t.indicator_specs)


def gap_trend(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return compare.gap_trend(_panel(t), t.geo_units, t.indicator_specs)
