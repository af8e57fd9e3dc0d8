"""Delivery of bulk actions that can be stopped and resumed, with a stored ledger of receipts.

Each task packs its actions into request bodies of limited size and records every confirmed request in
the ledger before long, and at once when the transport fails.  A retried task and a later run send only
what has no receipt.  Only the requests since a lost executor's last record are sent again, which is
safe because every action is keyed by id.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.sinks.bulk import INDEX, bulk_requests

RECEIPTS = "id string, seq int, copy int, request bigint, request_bytes bigint, run string"
_RECEIPT = pa.schema([("id", pa.string()), ("seq", pa.int32()), ("copy", pa.int32()), ("request", pa.int64()),
                      ("request_bytes", pa.int64()), ("run", pa.string())])
#: Requests that a task may send before it records them.
RECORDED_EVERY = 16
#: A request's number is that of its partition, shifted by as many bits, plus its place there.
_REQUEST_BITS = 33


def numbered_actions(changes: DataFrame) -> DataFrame:
    """The change set with ``copy``: the number of each action among those with its id and ``seq``."""
    order = Window.partitionBy("id", "seq").orderBy("op")
    return changes.withColumn("seq", F.col("seq").cast("int")).withColumn("copy", F.row_number().over(order))


def unsent_actions(changes: DataFrame, receipts: DataFrame, index: str = INDEX) -> DataFrame:
    """``(id, seq, copy, payload)`` of the actions without a receipt, an id's actions together and in order.

    Every step is keyed by id alone, so a change set that is partitioned by id stays where it is.
    """
    known = receipts.groupBy("id").agg(F.collect_set(F.struct("seq", "copy")).alias("known"))
    # As text an action is much smaller than as a document, so texts are sorted.
    requests = bulk_requests(changes, index).repartition("id").join(known, "id", "left")
    return numbered_actions(requests).where("known is null or not array_contains(known, struct(seq, copy))") \
        .sortWithinPartitions("id", "seq", "op").select("id", "seq", "copy", "payload")


def store_receipts(actions: DataFrame, ledger: str) -> None:
    """Add receipts for ``(id, seq, copy)`` to the ledger, as if an earlier run had sent them."""
    actions.select("id", "seq", "copy", F.lit(None).cast("bigint").alias("request"),
                   F.lit(None).cast("bigint").alias("request_bytes"), F.lit("before").alias("run")) \
        .write.mode("append").parquet(ledger)


def packed(actions: Iterator[tuple[str, int, int, str]], most: int) -> Iterator[tuple[list[tuple], str, int]]:
    """Consecutive actions as ``(actions, body, bytes)``, each body of at most ``most`` bytes.

    Only a body with a single action may be larger.
    """
    held, size = [], 0
    for action in actions:
        more = len(action[3].encode())
        if held and size + more > most:
            yield held, "".join(a[3] for a in held), size
            held, size = [], 0
        held.append(action)
        size += more
    if held:
        yield held, "".join(a[3] for a in held), size


class Ledger:
    """The receipts of one partition in one run, in files of their own."""

    def __init__(self, folder: str, run: str, part: int):
        self.storage, self.folder = FileSystem.from_uri(re.sub("^file:/+", "/", folder))
        self.run, self.part, self.pending = run, part, []

    def sent_before(self) -> pa.Table:
        """What earlier attempts at this partition have recorded."""
        files = [f.path for f in self.storage.get_file_info(FileSelector(self.folder))
                 if f.base_name.startswith(f"{self.run}-{self.part}-")]
        return pa.concat_tables([_RECEIPT.empty_table(), *[pq.read_table(f, filesystem=self.storage) for f in files]])

    def record(self) -> None:
        if self.pending:
            table = pa.Table.from_pylist(self.pending, _RECEIPT)
            pq.write_table(table, f"{self.folder}/{self.run}-{self.part}-{uuid.uuid4().hex}.parquet", filesystem=self.storage)
            self.pending = []


def resume_delivery(changes: DataFrame, send: Callable[[str], Sequence[str] | None], ledger: str,
                    max_bytes: int = 1_000_000, index: str = INDEX) -> DataFrame:
    """Send every action of the change set that has no receipt, and return one row for each.

    ``send(body)`` delivers one request and raises if that fails; then the run fails as well, and the
    ledger keeps the receipts up to there.  An upsert's two lines stay in one body, and an id's upsert
    goes before its deletes.  Nothing is sent when every action has a receipt.  ``ledger`` is an absolute
    path or URI of a folder that all executors reach.

    The rows are ``(id, seq, request, request_bytes)``: ``request`` numbers the request bodies of the run.
    """
    spark = changes.sparkSession
    run = uuid.uuid4().hex
    spark.createDataFrame([], RECEIPTS).write.mode("append").parquet(ledger)
    actions = unsent_actions(changes, spark.read.schema(RECEIPTS).parquet(ledger), index)

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        book = Ledger(ledger, run, part)
        before = book.sent_before()
        done = set(zip(*[before[c].to_pylist() for c in ("id", "seq", "copy")]))
        request = max(before["request"].to_pylist(), default=(part << _REQUEST_BITS) - 1)
        rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns]) if row[:3] not in done)
        sent = len(done)
        try:
            for held, body, size in packed(rows, max_bytes):
                send(body)
                request, sent = request + 1, sent + len(held)
                book.pending += [{"id": a[0], "seq": a[1], "copy": a[2], "request": request, "request_bytes": size,
                                  "run": run} for a in held]
                if request % RECORDED_EVERY == 0:
                    book.record()
        finally:
            book.record()
        yield pa.RecordBatch.from_arrays([pa.array([sent], pa.int64())], ["sent"])

    actions.mapInArrow(deliver, "sent long").agg(F.sum("sent")).collect()
    # An attempt that was given up may have recorded an action that another one sent again.
    receipts = spark.read.schema(RECEIPTS).parquet(ledger).where(F.col("run") == run)
    return receipts.groupBy("id", "seq", "copy").agg(F.min(F.struct("request", "request_bytes")).alias("r")) \
        .select("id", "seq", "r.request", "r.request_bytes")
