"""Bulk index actions as newline-delimited JSON, written to a folder or delivered in batches.

An upsert is two lines, ``{"update":{"_index":I,"_id":id}}`` then
``{"doc":D,"doc_as_upsert":true}`` with every document field present (NULLs written as
``null``); a delete is ``{"delete":{"_index":I,"_id":id}}``.  JSON is produced by ``to_json``,
so ids holding quotes or newlines stay valid and text stays UTF-8.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.session import materialize

INDEX = "file_cases"

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _action_line(kind: str, index: str) -> F.Column:
    target = F.struct(F.lit(index).alias("_index"), F.col("id").alias("_id"))
    return F.to_json(F.struct(target.alias(kind)))


def upsert_actions(changes: DataFrame, index: str = INDEX) -> DataFrame:
    """``(id, seq, line_no, line)``: the two lines of every upsert."""
    upserts = changes.where(F.col("op") == "upsert")
    body = F.to_json(F.struct(F.col("doc").alias("doc"), F.lit(True).alias("doc_as_upsert")),
                     _KEEP_NULLS)
    lines = F.array(F.struct(F.lit(1).alias("line_no"), _action_line("update", index).alias("line")),
                    F.struct(F.lit(2).alias("line_no"), body.alias("line")))
    return (upserts.select("id", "seq", F.inline(lines)))


def delete_actions(changes: DataFrame, index: str = INDEX) -> DataFrame:
    """``(id, seq, line_no, line)``: one line per delete, repeats kept."""
    deletes = changes.where(F.col("op") == "delete")
    return deletes.select("id", "seq", F.lit(1).alias("line_no"),
                          _action_line("delete", index).alias("line"))


def bulk_lines(changes: DataFrame, index: str = INDEX) -> DataFrame:
    """All action lines of a change set: ``id``, ``seq`` (0 upsert, 1 delete), ``line_no``."""
    lines = upsert_actions(changes, index).unionByName(delete_actions(changes, index))
    return lines.select("id", F.col("seq").cast("int"), F.col("line_no").cast("int"), "line")


def _in_file_order(lines: DataFrame) -> DataFrame:
    # All lines of an id go to one partition; sorting there puts an upsert's two lines next to
    # each other and before the id's deletes.
    return lines.repartition("id").sortWithinPartitions("id", "seq", "line_no")


def write_bulk_ndjson(changes: DataFrame, path: str, index: str = INDEX) -> DataFrame:
    """Write the change set as newline-terminated bulk lines to ``path``, replacing it.

    Returns ``(id, seq, line_no, line)`` of every line, read back from the written files.  A document
    holds its id as ``file_id``.
    """
    _in_file_order(bulk_lines(changes, index)).select("line").write.mode("overwrite").text(path)
    lines = changes.sparkSession.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
    kind = F.regexp_extract("line", r'^\{"(\w+)"', 1)
    ids = F.when(kind == "doc", F.get_json_object("line", "$.doc.file_id")) \
        .when(kind == "delete", F.get_json_object("line", "$.delete._id")) \
        .otherwise(F.get_json_object("line", "$.update._id"))
    return lines.select(ids.alias("id"), (kind == "delete").cast("int").alias("seq"),
                        F.when(kind == "doc", 2).otherwise(1).alias("line_no"), "line")


def bulk_requests(changes: DataFrame, index: str = INDEX, *keep: str) -> DataFrame:
    """One row per action, ``(id, seq, op, payload)``, the payload being its newline-ended lines.

    Columns named in ``keep`` come after ``op``.
    """
    upserts = changes.where(F.col("op") == "upsert")
    body = F.to_json(F.struct(F.col("doc").alias("doc"), F.lit(True).alias("doc_as_upsert")),
                     _KEEP_NULLS)
    upserts = upserts.select("id", "seq", "op", *keep, F.concat_ws(
        "\n", _action_line("update", index), body, F.lit("")).alias("payload"))
    deletes = changes.where(F.col("op") == "delete").select(
        "id", "seq", "op", *keep, F.concat(_action_line("delete", index), F.lit("\n")).alias("payload"))
    return upserts.unionByName(deletes).withColumn("seq", F.col("seq").cast("int"))


def submit_bulk(changes: DataFrame, send: Callable[[str], Sequence[str] | None],
                batch_size: int = 500, index: str = INDEX, max_bytes: int = 10_000_000) -> DataFrame:
    """Deliver the change set in batches of at most ``batch_size`` actions and ``max_bytes`` per request.

    Only a request with a single action may be larger.

    ``send(body)`` receives the concatenated action lines of one batch and returns one status
    per action (or ``None`` for all 'ok'); it raises on transport failure, which fails the task
    and lets Spark retry it.  A retried task resends the same batches, which is safe because
    every action is keyed by id.  Delivery happens in this call, and the receipts are stored.
    Nothing is sent for an empty change set.  The result has one
    receipt per action: ``(id, seq, op, batch, status)``.
    """
    requests = (bulk_requests(changes, index).repartition("id")
                .sortWithinPartitions("id", "seq"))

    def deliver(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        pending: list[pd.DataFrame] = []
        count, size, number = 0, 0, 0

        def flush(batch: pd.DataFrame, number: int) -> pd.DataFrame:
            statuses = send("".join(batch["payload"]))
            if statuses is None:
                statuses = ["ok"] * len(batch)
            if len(statuses) != len(batch):
                raise RuntimeError(f"transport returned {len(statuses)} statuses for "
                                   f"{len(batch)} actions")
            return pd.DataFrame({"id": batch["id"].values, "seq": batch["seq"].values,
                                 "op": batch["op"].values,
                                 "batch": f"{part}-{number}", "status": list(statuses)})

        for frame in frames:
            start = 0
            for i, more in enumerate(frame["payload"].map(lambda p: len(p.encode()))):
                if count and (count == batch_size or size + more > max_bytes):
                    yield flush(pd.concat([*pending, frame.iloc[start:i]], ignore_index=True), number)
                    pending, start, count, size, number = [], i, 0, 0, number + 1
                count, size = count + 1, size + more
            pending.append(frame.iloc[start:])
        if count:
            yield flush(pd.concat(pending, ignore_index=True), number)

    return materialize(requests.mapInPandas(
        deliver, "id string, seq int, op string, batch string, status string"), "bulk-receipts")


class FolderTransport:
    """A ``send`` that drops each request body into a folder, named by its content hash.

    Useful where the index is loaded from files.  A resent batch overwrites its own file, so
    retries do not duplicate work.  ``folder`` is an absolute path or the URI of any storage
    that ``pyarrow`` reaches; on a cluster it must be shared by all executors.
    """

    def __init__(self, folder: str):
        self.folder = re.sub("^file:/+", "/", folder)
        FileSystem.from_uri(self.folder)  # an unusable folder fails here, not in a task

    def __call__(self, body: str) -> list[str]:
        storage, root = FileSystem.from_uri(self.folder)
        storage.create_dir(root, recursive=True)
        data = body.encode("utf-8")
        name = hashlib.sha256(data).hexdigest() + ".ndjson"
        with storage.open_output_stream(f"{root}/{name}") as handle:
            handle.write(data)
        actions = sum(1 for line in body.split("\n")
                      if line.startswith(('{"update"', '{"delete"')))
        return ["written:" + name] * actions
