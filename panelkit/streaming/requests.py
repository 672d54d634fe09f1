"""Dashboard requests answered as they arrive.

Request rows (shaped like ``report_requests``) land as Parquet files; each
micro-batch opens the fact table anew, is answered with the KPI card data from
it and written to the answers table under its batch id. A replayed batch
overwrites its own output, the stream's checkpoint records committed
batches, and request ids already answered are skipped, so each request id
is answered exactly once across restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.reports import kpi_summary
from panelkit.operators.requests import RequestScope
from panelkit.sources.sinks import materialize
from panelkit.streaming.wide_files import _exists, _read_or_empty

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("focus", T.StringType()),
    T.StructField("start_period", T.IntegerType()),
    T.StructField("end_period", T.IntegerType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])
ANSWER_STATE = ("request_id bigint, indicator string, focus_value double, peer_value double, gap double, "
                "focus_change double, peer_change double, gap_status string, change_status string, "
                "focus_arrow string, peer_arrow string, gap_arrow string")


class KpiAnswerer:
    """Answers one micro-batch of requests from the current panel and its dimensions.

    ``open_panel`` returns the panel as it is now; it is called in every batch.
    """

    def __init__(self, open_panel: Callable[[], DataFrame], entities: DataFrame, indicators: DataFrame,
                 answers: str):
        self.open_panel = open_panel
        self.entities = entities
        self.indicators = indicators
        self.answers = answers

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reqs = batch.dropDuplicates(["request_id"])
        if _exists(spark, self.answers):
            done = spark.read.schema("request_id bigint, batch_id bigint").parquet(self.answers) \
                .where(F.col("batch_id") != batch_id)
            reqs = reqs.join(done.select("request_id").distinct(), "request_id", "left_anti")
        reqs = materialize(reqs)
        if reqs.limit(1).count() == 0:
            return
        cards = kpi_summary(RequestScope(reqs, self.open_panel(), self.entities, self.indicators))
        # Written to the batch's own folder, which holds the columns even when no request was valid.
        cards.write.mode("overwrite").parquet(os.path.join(self.answers, f"batch_id={batch_id}"))


def start_request_stream(spark: SparkSession, landing: str, open_panel: Callable[[], DataFrame],
                         entities: DataFrame, indicators: DataFrame, answers: str,
                         checkpoint: str, available_now: bool = True,
                         files_per_batch: int = 1):
    """Start answering the requests landing in ``landing``; returns the query."""
    reqs = (spark.readStream.schema(REQUEST_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    writer = reqs.writeStream.foreachBatch(KpiAnswerer(open_panel, entities, indicators, answers)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def stream_answers(spark: SparkSession, answers: str) -> DataFrame:
    """Every answer written so far, without the batch bookkeeping; empty before the first request."""
    return _read_or_empty(spark, answers, ANSWER_STATE)


def answers_path(store: str) -> str:
    return os.path.join(store, "answers")
