"""The seven standard analyses published as SQL views, and the full refresh run."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import panel, reports
from panelkit.operators.requests import RequestScope
from panelkit.session import output_path
from panelkit.sources import sinks, wide_files
from panelkit.sources.tables import load_tables

STANDARD_VIEWS = [
    ("v_flat", "flat_panel"),
    ("v_focus_vs_peers", "gap_to_peer_mean"),
    ("v_yoy_change", "period_change"),
    ("v_rankings", "directional_rank"),
    ("v_change_over_period", "change_over_period"),
    ("v_trend_index", "rebase_index"),
    ("v_cagr", "cagr"),
]


def stored_table(path: str) -> str:
    """The name under which SQL reads the Parquet table at ``path``."""
    return f"parquet.`{path.replace('`', '``')}`"


def view_text(name: str, **tables: str) -> str:
    """The SQL text of a view over the tables ``facts``, ``entities`` and ``indicators``."""
    read = lambda part: resources.files("panelkit.plans").joinpath(f"view_text/{part}.sql").read_text(encoding="utf-8")
    panel_text = read("panel").format(**tables)
    return read(name).format(panel=panel_text, members=read("members").format(panel=panel_text, **tables), **tables)


def register_views(spark: SparkSession, values: DataFrame | str, entities: DataFrame | str,
                   indicators: DataFrame | str) -> DataFrame:
    """Publish the seven analyses as session views; re-registering replaces them.

    Tables are given by name: one of the catalogue, or ``stored_table`` for a
    path. A view is kept as SQL text that Spark resolves at each query, so
    it always shows the tables as they are then. A DataFrame is taken too, but
    keeps the list of its files; see ``refresh_views``.

    Returns one row per view: view_name, query_name.
    """
    tables = {"facts": values, "entities": entities, "indicators": indicators}
    for name, source in tables.items():
        if isinstance(source, DataFrame):
            tables[name] = f"panelkit_{name}"
            source.createOrReplaceTempView(tables[name])
    for view, _ in STANDARD_VIEWS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS\n{view_text(view, **tables)}")
    return spark.createDataFrame(STANDARD_VIEWS, "view_name string, query_name string")


def refresh_views(spark: SparkSession) -> None:
    """Let views over DataFrames see the files their tables have now.

    Only lists the files again; nothing is computed or registered anew. Views
    over named tables need no refresh.
    """
    for view, _ in STANDARD_VIEWS:
        spark.catalog.refreshTable(view)


def register_views_job(spark: SparkSession, root: str) -> DataFrame:
    return register_views(spark, *[stored_table(f"{root}/{name}.parquet")
                                   for name in ("indicator_values", "geo_units", "indicator_specs")])


def refresh_report_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole refresh, in order, over the tables under ``root``.

    1. Load the delivered wide files (quarantining bad headers, lines, cells).
    2. Merge the loaded facts into the stored facts, key by key, and store them.
    3. Rebuild and store the entity and indicator dimensions.
    4. Register the standard views over the merged facts.
    5. Answer every pending request with its KPI card data, and store it.

    Returns the stored answers.
    """
    t = load_tables(spark, root)
    sinks.write_table(wide_files.quarantine_wide_lines(t.stat_files, t.stat_lines),
                      output_path(spark, "refresh/quarantine", out), partition_by=None,
                      check_key=None)
    loaded = wide_files.load_wide_files(t.stat_files, t.stat_lines, t.geo_units,
                                        t.indicator_specs)
    old = sinks.clean_facts(t.indicator_values, t.geo_units, t.indicator_specs)
    facts = sinks.write_facts(sinks.merge_facts(old, loaded, t.geo_units),
                              output_path(spark, "refresh/facts", out), replace_all=True)
    entities = sinks.write_table(panel.entity_dimension(t.geo_units),
                                 output_path(spark, "refresh/entities", out),
                                 partition_by=None, check_key=None)
    indicators_dim = sinks.write_table(panel.indicator_dimension(t.indicator_specs),
                                       output_path(spark, "refresh/indicators", out),
                                       partition_by=None, check_key=None)
    values = facts.select("entity", "period", "indicator", "value")
    register_views(spark, stored_table(output_path(spark, "refresh/facts", out)),
                   stored_table(f"{root}/geo_units.parquet"), stored_table(f"{root}/indicator_specs.parquet"))
    scope = RequestScope(t.report_requests, values, entities,
                         t.indicator_specs.join(indicators_dim.select("indicator"),
                                                "indicator", "left_semi"))
    answers = reports.kpi_summary(scope)
    return sinks.write_table(answers, output_path(spark, "refresh/kpi_answers", out),
                             partition_by=None, check_key=["request_id", "indicator"]) \
        .orderBy(F.col("request_id"), F.col("indicator"))
