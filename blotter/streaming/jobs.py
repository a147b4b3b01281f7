"""Streaming jobs over published crime report versions.

The input is a landing folder of Parquet files holding the 24 crime columns plus
``period``, arriving roughly in ``loaded_at`` order. Every job checkpoints its progress and
state in its own checkpoint folder, so a restart resumes where the last committed
micro-batch ended: file sinks are exactly-once, and table sinks are versioned per batch so
a replayed batch changes nothing.

Each ``run_*`` function starts the query with ``trigger(availableNow=True)`` (process what
has landed, in micro-batches, then stop) and waits for it; ``start_append`` runs any of the
append-only queries continuously on a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import report_date
from blotter.functions.rules import closed_flag
from blotter.operators.versions import merge_latest, publish_version, read_current
from blotter.plans.distance import parse_code_lines, with_weapon_hits
from blotter.sources.tables import CRIME_COLUMNS, CRIME_SCHEMA

REPORT_STREAM_SCHEMA = T.StructType(CRIME_SCHEMA.fields + [T.StructField("period", T.StringType())])
# Event-time allowance for late rows.
LATENESS = "7 days"
LATE_REPORT_DAYS = 365


def report_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame over the landing folder. A micro-batch takes all files that have
    landed: a delivery may be many files in no order of time, and reading only some of them
    would make the rows of the others look late. ``files_per_batch`` bounds a batch where each
    file holds a stretch of time of its own."""
    reader = spark.readStream.schema(REPORT_STREAM_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def daily_counts(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Rows per (area, UTC calendar day of loaded_at), emitted once the allowance has passed
    the day. Rows without a report number (watermark heartbeats) advance event time but
    are not counted."""
    w = F.window("loaded_at", "1 day")
    agg = (
        stream.withWatermark("loaded_at", lateness)
        .groupBy("area", w.alias("w"))
        .agg(F.count("dr_no").alias("reports"))
    )
    return agg.where(F.col("reports") > 0).select(
        "area", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reports"
    )


def first_arrivals(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each (dr_no, loaded_at) once, on first arrival; state older than the allowance is
    dropped, so the state store holds about one allowance of keys."""
    return (
        stream.withWatermark("loaded_at", lateness)
        .dropDuplicates(["dr_no", "loaded_at"])
        .select(*CRIME_COLUMNS, "period")
    )


def weapon_alerts(stream: DataFrame, codes: DataFrame) -> DataFrame:
    """Arriving rows whose MO tokens include a weapon code, with the matching codes sorted."""
    hits = with_weapon_hits(stream, codes)
    return hits.select("dr_no", "loaded_at", "area", "period", "weapon_codes").where(
        F.size("weapon_codes") > 0
    )


def late_report_alerts(stream: DataFrame, days: int = LATE_REPORT_DAYS) -> DataFrame:
    delay = F.datediff(report_date("date_rptd"), report_date("date_occ"))
    return stream.select(
        "dr_no", "loaded_at", "area", "period", delay.alias("delay_days")
    ).where(F.col("delay_days") >= days)


def closure_totals(stream: DataFrame) -> DataFrame:
    flagged = stream.withColumn("closed", closed_flag(F.col("status_desc")))
    return flagged.groupBy("area").agg(
        F.count("*").alias("total_cases"), F.sum("closed").cast("bigint").alias("closed_cases")
    ).withColumn("closed_case_rate", F.col("closed_cases") / F.col("total_cases") * 100)


def _append(df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )


def start_append(df: DataFrame, sink: str, checkpoint: str, every: str = "1 minute") -> StreamingQuery:
    """Runs an append-only streaming query continuously into a Parquet sink."""
    return (
        df.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start(sink)
    )


def run_daily_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    _run(_append(daily_counts(report_stream(spark, landing)), sink, checkpoint))
    return spark.read.parquet(sink)


def run_dedupe(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    _run(_append(first_arrivals(report_stream(spark, landing)), sink, checkpoint))
    return spark.read.parquet(sink)


def run_weapon_alerts(spark: SparkSession, landing: str, codes: DataFrame, sink: str,
                      checkpoint: str) -> DataFrame:
    _run(_append(weapon_alerts(report_stream(spark, landing), codes), sink, checkpoint))
    return spark.read.parquet(sink)


def run_late_report_alerts(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    _run(_append(late_report_alerts(report_stream(spark, landing)), sink, checkpoint))
    return spark.read.parquet(sink)


def run_closure_totals(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Running totals per area; after each micro-batch the whole result table is published
    as a new version of ``table``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch.sparkSession, batch, table, batch_id)

    q = (
        closure_totals(report_stream(spark, landing)).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return read_current(spark, table)


def run_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Merges every micro-batch into the table keyed by dr_no (newer loaded_at wins)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, batch, table, batch_id=batch_id)

    q = (
        report_stream(spark, landing).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return read_current(spark, table).select(*CRIME_COLUMNS, "period")


def codes_from_lines(lines: DataFrame) -> DataFrame:
    return parse_code_lines(lines)

