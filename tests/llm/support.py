"""Rows made up for these tests, odd ones included, and plain Python to compare with."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id string, node string, key string, size string"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(words))


def frame(spark, rows):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``.

    The table also has columns whose names operators might use themselves.
    """
    full = [(*r, *["en", "s1"][len(r) - 2:]) if len(r) < 4 else r for r in rows]
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in full], SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, non-ASCII and very long texts."""
    return [None, "", " \t\r\n\v\f ", "one", "one two three four", prose(1, 60), prose(1, 60),
            "É ß  x \x1cq z 日本 🜁", "a\nb\n\na\n b\nA\n", prose(2, 30_000), "x" * 5000,
            "the same words " * 40]
