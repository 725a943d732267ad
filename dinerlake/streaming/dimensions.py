"""Live menu and staff lists from their edit streams, and event routing to screens.

Each edit stream is applied per micro-batch with the same log semantics as the
batch jobs (``apply_menu_changes`` / ``apply_staff_changes``), starting from the
list the previous batch left. Applied edits are published as change events;
``route_events`` tells which screens each event refreshes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake import schemas
from dinerlake.operators import changes
from dinerlake.operators.replay import EVENT_OF
from dinerlake.streaming.orders import stream_path, write

# Screens refreshed by each kind of change event.
ORDER_VIEWS = ("waiter", "kitchen", "manager")
EVENT_VIEWS = {
    **{event: ORDER_VIEWS for event in EVENT_OF.values()},
    "menu_updated": ("manager_menu",),
    "waiter_added": ("manager_staff",),
    "waiter_deleted": ("manager_staff",),
}


def routing_table(spark: SparkSession) -> DataFrame:
    """``type, view``: one row per event type and screen it refreshes."""
    rows = [(event, view) for event, views in EVENT_VIEWS.items() for view in views]
    return spark.createDataFrame(rows, "type string, view string")


def route_events(events: DataFrame) -> DataFrame:
    """``source, seq, type, view`` for every event and every screen it reaches.

    The routing table has a fixed size (event kinds x screens), so it is
    broadcast to the event stream.
    """
    return events.join(F.broadcast(routing_table(events.sparkSession)), "type").select(
        "source", "seq", "type", "view")


@dataclass
class DimensionLog:
    """foreachBatch handler applying one edit stream to its list."""

    spark: SparkSession
    out_root: str
    kind: str  # "menu" or "staff"
    initial: DataFrame
    references: tuple[DataFrame, DataFrame, DataFrame, DataFrame] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            current = self.initial
        else:
            current = self.spark.read.parquet(f"{self.out_root}/state/{batch_id - 1}")
        if self.kind == "menu":
            result = changes.apply_menu_changes(batch, current)
        else:
            result = changes.apply_staff_changes(batch, current, *self.references)
        write(result.table, f"{self.out_root}/state/{batch_id}")
        write(result.events, f"{self.out_root}/events/batch_id={batch_id}")
        write(result.rejects, f"{self.out_root}/rejects/batch_id={batch_id}")


def run_dimension_log(spark: SparkSession, kind: str, source: str, out_root: str, initial: DataFrame,
                      references=None, until_drained: bool = True, files_per_batch: int | None = None):
    """Start (or resume) the menu or staff edit stream; returns the streaming query."""
    schema = schemas.MENU_CHANGES if kind == "menu" else schemas.STAFF_CHANGES
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    handler = DimensionLog(spark, out_root, kind, initial, references)
    writer = (reader.parquet(stream_path(source)).writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{out_root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if until_drained else writer.trigger(processingTime="5 seconds")
    return writer.start()
