"""Secret scans that use the whole corpus to tell live credentials from copied examples.

Fixed patterns find assigned passwords, access keys and long hexadecimal strings.  Other
random-looking strings are only candidates: hashes of all candidate values are counted by
distinct owners and repositories, and a string becomes a finding when few owners hold it.  A
sample key that was copied from a manual into many repositories is left alone.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.session import materialize

#: Kinds in reporting order; spans that start together are listed in this order.
KINDS = ["assign", "access", "hex", "random"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_SPAN = T.ArrayType(T.StructType().add("kind", "integer").add("start", "integer").add("end", "integer")
                    .add("value", "binary"))


def entropy(value: str) -> float:
    """Bits per character of the value's own character frequencies."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _looks_random(value: str) -> bool:
    return (any(c.isdigit() for c in value) and any(c.isupper() for c in value)
            and any(c.islower() for c in value) and entropy(value) >= 3.5)


def find_spans(text: str) -> list[tuple[int, int, int, bytes]]:
    """``(kind, start, end, value hash)`` of every match, in code points, by start and kind.

    Matches of one kind never overlap; random-looking strings are left out where they touch a
    match of a fixed pattern.
    """
    found = [(0, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(1, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(2, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    fixed = sorted((s, e) for _, s, e, _ in found)
    at = 0
    for m in _RANDOM.finditer(text):
        if _looks_random(m[0]):
            while at < len(fixed) and fixed[at][1] <= m.start():
                at += 1
            if not any(s < m.end() and e > m.start() for s, e in fixed[at:at + 3]):
                found.append((3, m.start(), m.end(), m[0]))
    found.sort(key=lambda x: (x[1], x[0]))
    return [(k, s, e, hashlib.blake2b(v.encode(), digest_size=16).digest()) for k, s, e, v in found]


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                 owner: str = "source", repository: list[str] | None = None,
                 max_owners: int = 2) -> DataFrame:
    """Findings of every row of ``docs``: counts, spans and how widely their values are copied.

    A candidate value held by at most ``max_owners`` owners and as many repositories per owner
    counts as owner-specific.  ``repository`` names the columns that tell repositories of one
    owner apart.  A null owner is an owner of its own, a null or empty text has no findings, and
    repeated rows are each reported but add no owner.
    """
    repository = repository or [owner]
    kept = docs.select(F.col(id).alias("_id"), F.col(owner).cast("string").alias("_owner"),
                       F.xxhash64(owner, *repository).alias("_repository"),
                       F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("value", pa.binary())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "value"), s)) for s in find_spans(t or "")]
                     for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(spans, kind)], [*batch.schema.names[:3], "_spans"])

    schema = kept.drop("_text").schema.add("_spans", _SPAN)
    scanned = materialize(kept.mapInArrow(run, schema).withColumn(
        "_row", F.monotonically_increasing_id()), "secret-spans")
    held = scanned.select("_row", "_owner", "_repository", F.explode("_spans").alias("span"))
    spread = (held.select(F.col("span.value").alias("value"), "_owner", "_repository").distinct()
              .groupBy("value", "_owner").agg(F.count(F.lit(1)).alias("repositories"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("owners"),
                                    F.max("repositories").alias("repositories")))
    specific = spread.where((F.col("owners") <= max_owners)
                            & (F.col("repositories") <= max_owners)).select("value")
    judged = (held.withColumn("value", F.col("span.value"))
              .join(specific.withColumn("specific", F.lit(True)), "value", "left")
              .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct(
                  F.col("span.start").alias("start"), F.col("span.kind").alias("kind"),
                  F.col("span.end").alias("end"),
                  F.coalesce("specific", F.lit(False)).alias("specific")))).alias("found")))
    out = (scanned.select("_row", "_id").join(judged, "_row", "left")
           .withColumn("found", F.coalesce("found", F.array().cast(judged.schema["found"].dataType))))
    number = lambda keep: F.size(F.filter("found", keep)).cast("long")
    of_kind = lambda k: number(lambda x: x["kind"] == k).alias(f"n_{KINDS[k]}")
    return out.select(
        F.col("_id").alias(id),
        *map(of_kind, range(3)),
        F.sha2(_listed(F.filter("found", lambda x: x["kind"] < 3)).cast("binary"), 256)
        .alias("base_sha256"),
        _listed(F.filter("found", lambda x: (x["kind"] < 3) | x["specific"])).alias("spans"),
        number(lambda x: x["specific"]).alias("n_owner_specific"),
        number(lambda x: ~x["specific"]).alias("n_widely_copied"))
