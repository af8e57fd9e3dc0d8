"""Deliveries that stop half-way and go on, and the size of their requests."""

import json
from collections import Counter
from pathlib import Path

import pytest

from docfold import jobs
from docfold.sinks.bulk import submit_bulk
from docfold.sinks.delivery import RECEIPTS, packed, resume_delivery, unsent_actions
from tests.support import shuffled_columns


class Outbox:
    """Keeps each request body as a file and refuses bodies that hold ``bad``."""

    def __init__(self, folder, bad="\0"):
        self.folder, self.bad = str(folder), bad

    def __call__(self, body):
        import uuid
        if self.bad in body:
            raise ConnectionError("the index does not answer")
        Path(self.folder, uuid.uuid4().hex).write_text(body)

    def bodies(self):
        return [p.read_text() for p in Path(self.folder).iterdir()]


def actions(bodies):
    lines = [json.loads(line) for body in bodies for line in body.splitlines()]
    return Counter((kind, line[kind]["_id"]) for line in lines for kind in ("update", "delete") if kind in line)


def test_bodies_stay_within_the_limit():
    rows = [("a", 0, 1, "é" * n) for n in (3, 3, 4, 30, 1, 1)]
    got = [([len(a[3]) for a in held], size) for held, body, size in packed(iter(rows), 12) if size == len(body.encode())]
    assert got == [([3, 3], 12), ([4], 8), ([30], 60), ([1, 1], 4)]


def test_texts_of_actions_are_not_shuffled(spark, odd):
    found = shuffled_columns(unsent_actions(jobs.changes_full(spark, odd), spark.createDataFrame([], RECEIPTS)))
    assert "dl_file_id" in found and not found & {"doc", "payload"}
