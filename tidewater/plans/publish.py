"""Publishing records to an outbound stream in size-limited chunks.

Records are numbered into chunks inside each task: a chunk closes before a
record that would take it past 499 records or 5,242,000 payload bytes.  A single
record above the byte limit fits in no chunk; it gets no chunk number and is
not sent.  The sending itself is a caller-supplied function, run per chunk in
the same pass; records it reports as throttled are retried up to three times,
then the task fails so the batch can be retried as a whole (at-least-once).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tidewater.session import run_dir, ship_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Outbound limits per request: records and payload bytes.
MAX_CHUNK_RECORDS = 499
MAX_CHUNK_BYTES = 5_242_000
MAX_RETRIES = 3
RETRY_PAUSE_SECONDS = 1.0

# A sender takes [(partition_key, data), ...] and returns the indices it could not accept.
Sender = Callable[[list[tuple[str, str]]], list[int]]


def _in_chunks(sender_factory: Callable[[], Sender] | None = None):
    """The function that numbers a task's records into chunks, and sends these if there is a sender."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        substitute = f"partition-{ctx.partitionId() if ctx else 0}"
        sender = sender_factory() if sender_factory else None
        chunk, count, size, waiting = 0, 0, 0, []
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("data")))
            keys = pc.fill_null(batch.column("partition_key"), substitute)
            chunks = []
            for place, n in enumerate(pc.binary_length(batch.column("data")).to_pylist()):
                if n > MAX_CHUNK_BYTES:
                    chunks.append(None)
                    continue
                if count > 0 and (count + 1 > MAX_CHUNK_RECORDS or size + n > MAX_CHUNK_BYTES):
                    if sender:
                        send_with_retries(sender, waiting)
                    chunk, count, size, waiting = chunk + 1, 0, 0, []
                chunks.append(chunk)
                count, size = count + 1, size + n
                if sender:
                    waiting.append((keys[place].as_py(), batch.column("data")[place].as_py()))
            yield pa.RecordBatch.from_arrays([keys, *batch.columns[1:], pa.array(chunks, pa.int32())],
                                             names=[*batch.schema.names, "chunk"])
        if waiting:
            send_with_retries(sender, waiting)

    return run


def chunk_records(records: DataFrame, *more: str, sender_factory: Callable[[], Sender] | None = None) -> DataFrame:
    """Records as they are handed to the sender: null data dropped, keys filled, chunk numbers.

    ``more`` names further columns to carry along.  ``chunk`` is null for a
    record that is too large to send.
    """
    outbound = records.select("partition_key", "data", *more)
    schema = StructType([*outbound.schema.fields, StructField("chunk", IntegerType())])
    return outbound.mapInArrow(_in_chunks(sender_factory), schema)


def send_with_retries(sender: Sender, chunk: list[tuple[str, str]],
                      pause: float = RETRY_PAUSE_SECONDS) -> None:
    """Send one chunk; resend throttled records up to three times, then raise."""
    pending = chunk
    for attempt in range(MAX_RETRIES + 1):
        failed = sender(pending)
        if not failed:
            return
        if attempt == MAX_RETRIES:
            raise RuntimeError(f"{len(failed)} records still throttled after {MAX_RETRIES} retries")
        pending = [pending[i] for i in failed]
        time.sleep(pause)


def publish_events(records: DataFrame, sender_factory: Callable[[], Sender]) -> DataFrame:
    """Send every record with non-null data, chunk by chunk, on the executors.

    ``sender_factory`` is called once per task to build a client.  Returns the
    chunked records as the sending tasks stored them, so reading the result
    sends nothing again.  Records too large to send have a null ``chunk``.
    """
    chunked = chunk_records(records, sender_factory=sender_factory)
    path = run_dir(records.sparkSession, "published")
    chunked.write.parquet(path)
    return records.sparkSession.read.schema(chunked.schema).parquet(path)


def rows_as_json(frame: DataFrame, partition_key: str) -> DataFrame:
    """Each row as one JSON document (null columns left out) under one key."""
    return frame.select(F.lit(partition_key).alias("partition_key"),
                        F.to_json(F.struct(*frame.columns)).alias("data"))


def accept_all() -> Sender:
    """A sender that accepts every record (for dry runs)."""
    return lambda chunk: []


ship_by_value(__name__)
