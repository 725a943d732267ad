"""Decode the raw request feed as it arrives.

Each micro-batch of raw requests is decoded with the batch decoder; typed
commands and quarantined requests (with their raw body) are written into
folders named by batch id, so a retried batch replaces its own output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dinerlake import schemas
from dinerlake.sources.requests import parse_order_requests, rejected_requests
from dinerlake.streaming.orders import stream_path, write


@dataclass
class RequestDecoder:
    out_root: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_order_requests(batch)
        write(parsed, f"{self.out_root}/commands/batch_id={batch_id}")
        write(rejected_requests(batch, parsed), f"{self.out_root}/rejects/batch_id={batch_id}")


def run_request_decoder(spark: SparkSession, source: str, out_root: str, until_drained: bool = True,
                        files_per_batch: int | None = None):
    """Start (or resume) decoding the raw request feed at ``source``; returns the query."""
    reader = spark.readStream.schema(schemas.RAW_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(stream_path(source)).writeStream.foreachBatch(RequestDecoder(out_root))
              .option("checkpointLocation", f"{out_root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if until_drained else writer.trigger(processingTime="5 seconds")
    return writer.start()
