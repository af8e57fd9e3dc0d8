"""Token counts under a unigram vocabulary, without building the tokens.

The best segmentation of a text has the highest sum of piece scores.  An Aho-Corasick automaton
lists all vocabulary pieces that end at each character; dynamic programming keeps, for every
position, the best score up to it and how many pieces that segmentation has.  Spaces become
``▁``.  Where no piece reaches from a word into the spaces after it, each word is counted on its
own with all spaces before it, and repeated words cost one lookup.  Under other vocabularies a
text is segmented as a whole.

Ties go as in the ``tokenizers`` library: of equal scores, the segmentation whose last piece
starts first wins.  A character that no piece covers scores ten below the worst piece; such
characters in a row form one unknown token, or one token per byte if the vocabulary has bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Distinct words whose counts one task keeps.
CACHED_WORDS = 2_000_000


class UnigramCounter:
    """Counts tokens of words under ``(piece, score)`` pairs; ``unknown`` is the unknown piece."""

    def __init__(self, pieces: Iterable[tuple[str, float]], unknown: int | None = 0):
        pieces = list(pieces)
        self.bytes = {p for p, _ in pieces if len(p) == 6 and p.startswith("<0x")}
        self.miss = min((s for _, s in pieces), default=0.0) - 10.0
        self.unknown = pieces[unknown][0] if unknown is not None and pieces else None
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score, piece == self.unknown))
        self.automaton.make_automaton()
        plain = {p for p, _ in pieces if p != self.unknown}
        apart = SPACE in plain and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in plain)
        self.parts = re.compile(f"{SPACE}+[^{SPACE}]*" if apart else "(?s).+")
        self.known: dict[str, int] = {}

    def _unknown_tokens(self, text: str) -> int:
        raw = text.encode()
        return len(raw) if all(f"<0x{b:02X}>" in self.bytes for b in raw) else 1

    def word(self, word: str) -> int:
        """Tokens of one word with its spaces; the whole of it is segmented, whatever its length."""
        # Per position: score, pieces so far, and where a run of unknown characters began.
        best = [(0.0, 0, -1)]
        matches = self.automaton.iter(word) if len(self.automaton) else iter(())
        ended, pending = next(matches, (-1, None))
        for at in range(len(word)):
            ending = []
            while pending is not None and ended == at:
                ending.append(pending)
                ended, pending = next(matches, (-1, None))
            top, single = None, False
            for length, score, is_unknown in sorted(ending, reverse=True):
                single |= length == 1
                start = best[at + 1 - length]
                if top is None or start[0] + score > top[0]:
                    top = (start[0] + score, start[1] + 1, -1) if not is_unknown else self._miss(best, word, at, score)
            if not single and (top is None or best[at][0] + self.miss > top[0]):
                top = self._miss(best, word, at, self.miss)
            best.append(top)
        return best[-1][1]

    def _miss(self, best: list, word: str, at: int, score: float) -> tuple[float, int, int]:
        total, count, run = best[at]
        run = run if run >= 0 else at
        before = best[run][1]
        return total + score, before + self._unknown_tokens(word[run:at + 1]), run

    def count(self, text: str) -> int:
        """Tokens of a text; an empty text has none."""
        if not text:
            return 0
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        total, known = 0, self.known
        spaced = text.replace(" ", SPACE)
        for word in self.parts.findall(spaced if spaced[0] == SPACE else SPACE + spaced):
            n = known.get(word)
            if n is None:
                n = known[word] = self.word(word)
            total += n
        return total


@lru_cache(maxsize=1)
def _counter(pieces: tuple[tuple[str, float], ...]) -> UnigramCounter:
    """One counter for all tasks of a Python worker, so they share its known words."""
    return UnigramCounter(pieces)


def count_tokens(docs: DataFrame, pieces: Iterable[tuple[str, float]], *, id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``id`` and ``n_tokens`` of every row; a null text has no tokens, repeated rows count alike."""
    pieces = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(pieces.value)
        for batch in batches:
            counts = [counter.count(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                             [batch.schema.names[0], "n_tokens"])

    kept = docs.select(F.col(id), F.col(text).alias("_text"))
    return kept.mapInArrow(run, kept.select(id).schema.add("n_tokens", "long"))


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file that the driver can read."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
