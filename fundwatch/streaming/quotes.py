"""Incremental quote jobs on Structured Streaming.

Quote files arriving in a folder are read as a stream; each micro-batch is
merged into the keyed current quote table and the derived tables are
refreshed for what the batch touched (``foreachBatch``). Progress is kept in
a checkpoint folder, so a restarted query resumes after the last committed
batch; because every merge is idempotent, a batch replayed after a failure
leaves the tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwatch.operators.silence import SILENT_AFTER, record_silences
from fundwatch.operators.upsert import refresh_latest, refresh_movers, upsert_quotes
from fundwatch.sources.schemas import QUOTE_FEED


def quote_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Quote deliveries in ``folder`` whose names match ``pattern``, as a stream.

    A delivery is one Parquet file or a folder of them, as Spark writes a table.
    """
    reader = spark.readStream.schema(QUOTE_FEED.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}").select(*QUOTE_FEED.columns)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    def handle_once_read(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle_once_read).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_quote_upsert(stream: DataFrame, current_path: str, checkpoint: str,
                        available_now: bool = True):
    """Merge each micro-batch into the current quote table."""
    def handle(batch: DataFrame, _batch_id: int) -> None:
        upsert_quotes(batch, current_path)
    return _run(stream, handle, checkpoint, available_now)


def stream_latest_quotes(stream: DataFrame, current_path: str, latest_path: str,
                         checkpoint: str, available_now: bool = True):
    """Keep each fund's latest non-null share price current as rows arrive.

    No window is applied: readers filter the latest table by date.
    """
    def handle(batch: DataFrame, _batch_id: int) -> None:
        merged = upsert_quotes(batch, current_path)
        refresh_latest(batch, merged, current_path, latest_path)
    return _run(stream, handle, checkpoint, available_now)


def stream_movers(stream: DataFrame, current_path: str, movers_path: str, checkpoint: str,
                  pct=3, available_now: bool = True):
    """Keep the movers of every quote date current, late and revised rows included."""
    def handle(batch: DataFrame, _batch_id: int) -> None:
        merged = upsert_quotes(batch, current_path)
        refresh_movers(batch, current_path, movers_path, pct)
    return _run(stream, handle, checkpoint, available_now)


def stream_silence_alerts(stream: DataFrame, out: str, checkpoint: str, days: int = SILENT_AFTER,
                          available_now: bool = True):
    """Alert when a fund falls more than ``days`` days behind the others, and close it when it catches up.

    Files must come in order of arrival, and rows received at one moment in one file.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        record_silences(batch, batch_id, out, days)
    return _run(stream, handle, checkpoint, available_now)
