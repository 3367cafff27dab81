"""Keeping the newest snapshot per issue while export files arrive.

Each micro-batch is merged into a stored table by issueId (see ``sources.stored``): arrival order
does not matter, late rows with an older ``updated`` never win, and copies change nothing.
Progress is kept in the checkpoint folder, so a restarted query continues with the files it has
not yet taken in, and a micro-batch that comes again is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from effortlens.operators.snapshots import latest_snapshot
from effortlens.sources.stored import StoredTable


def current_issues(spark: SparkSession, table: str) -> StoredTable:
    """The stored table of each issue's newest snapshot."""
    return StoredTable(spark, table, latest_snapshot)


def start_latest_snapshots(stream: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Start upserting the newest snapshot per issueId of ``stream`` into ``table``."""
    stored = current_issues(stream.sparkSession, table)
    writer = stream.writeStream.foreachBatch(stored.add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """The current state: one row per issueId, the snapshot with the greatest ``updated``."""
    return current_issues(spark, table).read()
