"""Stored tables: the keyed fact table, merges into it, and wide-file export.

The fact table is Parquet partitioned by indicator. Writes use dynamic
partition overwrite, so rewriting some indicators replaces exactly their
partitions and a rerun over the same input leaves the same table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import VALUE_TYPE
from panelkit.operators.panel import KEY, DuplicateKeyError, deal_panel, panel
from panelkit.session import checkpoint_dir

FACT_COLUMNS = ["entity", "period", "indicator", "value"]


def check_unique_key(df: DataFrame, key: list[str] = KEY) -> None:
    """Raise ``DuplicateKeyError`` when a key appears more than once."""
    repeated = df.groupBy(*key).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        shown = "; ".join(str(tuple(r[k] for k in key)) for r in repeated)
        raise DuplicateKeyError(f"key repeated: {shown}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the session's checkpoint folder.

    Used before overwriting a table the plan reads from, so the write never
    depends on files it replaces.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: str | None = "indicator",
                check_key: list[str] | None = KEY, replace_all: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back.

    By default only the partitions present in ``df`` are replaced (dynamic
    partition overwrite); with ``replace_all`` the whole table is. With
    ``check_key``, the rows are persisted (memory, spilling to disk),
    checked for a repeated key, and only then written, so the check and the
    write share one computation. Rows are rebalanced on the partition column
    before writing: adaptive execution gathers each partition value into few
    tasks (few files per partition) and splits a hot value across several.
    """
    if check_key:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if check_key:
            check_unique_key(df, check_key)
        mode = "static" if replace_all else "dynamic"
        # Only after persisting: partitions of persisted rows can't be split any more.
        rows = df.hint("rebalance", partition_by) if partition_by else df
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
    finally:
        if check_key:
            df.unpersist()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_facts(values: DataFrame, entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """The panel as a clean keyed table: known codes only, one row per key."""
    return panel(values, indicators, entities).select(
        *FACT_COLUMNS[:-1], F.col("value").cast(VALUE_TYPE).alias("value"))


def write_facts(facts: DataFrame, path: str, replace_all: bool = False) -> DataFrame:
    """Store facts partitioned by indicator after checking the key is unique.

    Only the indicators present in ``facts`` are replaced, unless
    ``replace_all`` rebuilds the whole table.
    """
    ordered = facts.select(*FACT_COLUMNS, *[c for c in facts.columns if c not in FACT_COLUMNS])
    stored = write_table(ordered, path, replace_all=replace_all)
    return stored.select(*ordered.columns)


def combine_indicators(*facts: DataFrame) -> DataFrame:
    """Bag union of per-indicator fact frames into one long table, matched by column name."""
    out = facts[0]
    for more in facts[1:]:
        out = out.unionByName(more)
    return out


def merge_facts(old: DataFrame, new: DataFrame, entities: DataFrame | None = None) -> DataFrame:
    """Upsert ``new`` into ``old`` key by key; each has one row per key.

    Every new row, marked ``source = 'file'``, plus every old row whose key
    has no new row, marked ``source = 'table'``. Merging the same rows again
    changes nothing. With ``entities`` given, their number tells how many tasks share the rows.
    """
    # A flag instead of the source's name: Spark groups by hashing only while all results have a fixed size.
    both = new.select(*FACT_COLUMNS, F.lit(True).alias("is_new")).unionByName(
        old.select(*FACT_COLUMNS, F.lit(False).alias("is_new")))
    if entities is not None:
        both = deal_panel(both, entities, "entity")
    return both.groupBy(*KEY).agg(
        F.max_by("value", "is_new").alias("value"), F.max("is_new").alias("is_new")).select(
        *FACT_COLUMNS, F.when(F.col("is_new"), "file").otherwise("table").alias("source"))


def merge_impact(old: DataFrame, new: DataFrame) -> DataFrame:
    """What merging ``new`` into ``old`` would change, as counts of keys per indicator and year."""
    side = lambda df, name: df.select(*KEY, F.col("value").alias(name), F.lit(True).alias(f"in_{name}"))
    both = side(old, "old").unionByName(side(new, "new"), allowMissingColumns=True).groupBy(*KEY).agg(
        *[F.max(c).alias(c) for c in ("old", "new", "in_old", "in_new")])
    o, n = F.col("old"), F.col("new")
    paired = F.col("in_old") & F.col("in_new")
    count = lambda kind, name: F.count(F.when(kind, 1)).alias(name)
    return both.groupBy("indicator", "period").agg(
        count(paired & o.eqNullSafe(n), "n_same"), count(paired & (o != n), "n_changed"),
        count(paired & o.isNull() & n.isNotNull(), "n_filled"),
        count(paired & o.isNotNull() & n.isNull(), "n_emptied"),
        count(F.col("in_old").isNull(), "n_new"), count(F.col("in_new").isNull(), "n_kept"),
        F.max(F.when(paired & (o != n), F.abs(o - n))).cast("decimal(13,3)").alias("largest_change"))


def wide_lines(facts: DataFrame, indicators: DataFrame, periods: list[int]) -> DataFrame:
    """One wide line per (indicator, entity) in the file of its dataset.

    The key is ``A,<breakdown>,<unit>,<entity>``; cells hold the value with
    exactly three decimals, or ':' when it is NULL or the period has no row.
    """
    rows = facts.where(F.col("period").between(periods[0], periods[-1]))
    text = F.coalesce(F.col("value").cast(VALUE_TYPE).cast("string"), F.lit(":"))
    cells = [F.max(F.when(F.col("period") == p, text)).alias(f"c{p}") for p in periods]
    per_series = rows.groupBy("indicator", "entity").agg(*cells)
    specs = indicators.select("indicator", "dataset", "breakdown_code", "unit_code")
    joined = per_series.join(specs, "indicator")
    key = F.concat_ws(",", F.lit("A"), F.col("breakdown_code"), F.col("unit_code"),
                      F.col("entity"))
    line = F.concat_ws("\t", key, *[F.coalesce(F.col(f"c{p}"), F.lit(":")) for p in periods])
    return joined.select("dataset", "indicator", "entity", line.alias("line"))


def wide_header(periods: list[int]) -> str:
    return "freq,breakdown,unit,geo\\period\t" + "\t".join(str(p) for p in periods)


def write_wide_files(lines: DataFrame, path: str, periods: list[int]) -> None:
    """Write one tab-separated file per dataset under ``path/dataset=<code>/``.

    The header comes first, then the lines ordered by indicator and entity.
    All lines of a dataset go to one task so that it writes a single file.
    """
    spark = lines.sparkSession
    datasets = lines.select("dataset").distinct()
    header = datasets.select("dataset", F.lit(0).alias("_order"), F.lit("").alias("indicator"),
                             F.lit("").alias("entity"), F.lit(wide_header(periods)).alias("line"))
    body = lines.select("dataset", F.lit(1).alias("_order"), "indicator", "entity", "line")
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    out = header.unionByName(body).repartition(n, "dataset").sortWithinPartitions(
        "dataset", "_order", "indicator", "entity")
    out.select("dataset", "line").write.mode("overwrite").partitionBy("dataset") \
        .option("lineSep", "\n").text(path)
