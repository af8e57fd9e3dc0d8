"""Language of every word, in texts that may switch between languages.

A linear-chain conditional random field: each word has a score for every language from its prefixes,
suffixes, letter n-grams and whether a lexicon knows it, and each pair of neighbouring words has a
learned score for staying in a language or switching.  The forward-backward algorithm turns these
into the probability of each language for each word, in the light of the whole text.

Words are runs of ASCII letters and of bytes outside ASCII.  The model is fitted on a bounded sample
of labelled texts.  As these are mostly in one language, half of the training sequences are
joined from two of them, so that the field also learns what a switch looks like.
Lafferty, McCallum and Pereira, "Conditional random fields" (ICML 2001).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.llm.text import Block, blocks, first_of_run, hashes

#: Labelled texts per language that the model is fitted on, at most.
TEXTS = 400
#: Training sequences, their length in words, and passes over them.
SEQUENCES, LENGTH, PASSES = 8192, 32, 5
#: Weights that features share by hash, as a power of two.
WEIGHT_BITS = 17
AFFIXES, GRAM = (1, 2, 3, 4), 3
#: Words whose probabilities are computed side by side in a long text.
CHUNK = 32
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_U = np.uint64


@dataclass
class Words:
    """The distinct words of a block and where each text uses them."""

    hash: np.ndarray  # of each distinct word
    feature: np.ndarray  # all features of all distinct words
    owner: np.ndarray  # the word that each feature belongs to
    used: np.ndarray  # word at each place of the texts
    row: np.ndarray  # text at each place
    starts: np.ndarray  # first byte at each place
    ends: np.ndarray


def read_words(block: Block) -> Words:
    starts, ends = block.spans(_IS_LETTER[block.data])
    prefix = block.prefix(lower=True)
    found, one, used = np.unique(hashes(prefix, starts, ends), return_index=True, return_inverse=True)
    first, last = starts[one], ends[one]
    every, size = np.arange(len(found)), last - first
    feature, owner = [], []
    for i, affix in enumerate(AFFIXES):
        long = size >= affix
        for j, (a, b) in enumerate(((first, first + affix), (last - affix, last))):
            feature.append(hashes(prefix, a[long], b[long]) + _U(2 * i + j + 1))
            owner.append(every[long])
    grams = np.maximum(size - GRAM + 1, 0)
    at = np.repeat(first, grams) + np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams)
    feature.append(hashes(prefix, at, at + GRAM))
    owner.append(np.repeat(every, grams))
    feature = (np.concatenate(feature) >> _U(5)) % _U(1 << WEIGHT_BITS)
    return Words(found, feature.astype(np.int64), np.concatenate(owner), used, block.rows_of(starts), starts, ends)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (feature, language)
    known: np.ndarray  # sorted word hashes of the lexicon
    typical: np.ndarray  # language that each known word is typical of
    lexicon: np.ndarray  # (typical language or none, language)
    switch: np.ndarray  # (language, next language)

    def entry(self, words: np.ndarray) -> np.ndarray:
        """The language that each word is typical of, or the number of languages for none."""
        if not len(self.known):
            return np.full(len(words), len(self.languages))
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        return np.where(self.known[at] == words, self.typical[at], len(self.languages))

    def scores(self, words: Words, entry: np.ndarray) -> np.ndarray:
        """The score of every distinct word for every language."""
        own = [np.bincount(words.owner, self.weights[words.feature, i], len(words.hash))
               for i in range(len(self.languages))]
        return np.stack(own, axis=1) + self.lexicon[entry]

    def probabilities(self, scores: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Probability of every language at each place, given all words of its text.

        Texts are cut into chunks.  The products of all steps of a chunk carry the state from chunk
        to chunk, and then all chunks are worked through side by side.
        """
        if not len(row):
            return scores
        first = np.nonzero(first_of_run(row))[0]
        size = np.diff(np.r_[first, len(row)])
        chunks = -(-size // CHUNK)
        of_text = np.cumsum(chunks) - chunks
        text = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(row)) - first[text]
        cell = (of_text[text] + place // CHUNK) * CHUNK + place % CHUNK
        total, count = int(chunks.sum()), len(self.languages)
        odds = np.ones((total * CHUNK, count))
        odds[cell] = np.exp(scores - scores.max(axis=1, keepdims=True))
        live = np.zeros(total * CHUNK, bool)
        live[cell] = True
        odds, live = odds.reshape(total, CHUNK, count), live.reshape(total, CHUNK)
        steps = np.exp(self.switch - self.switch.max())

        before, after = np.ones((total, count)), np.ones((total, count))
        if chunks.max() > 1:
            across = odds[:, 0, :, None] * np.eye(count)
            for i in range(1, CHUNK):
                new = (across @ steps) * odds[:, i, None]
                across = np.where(live[:, i, None, None], new / new.sum(axis=(1, 2), keepdims=True), across)
            for i in range(1, int(chunks.max())):
                at = of_text[chunks > i] + i
                state = np.einsum("ni,nij->nj", before[at - 1], across[at - 1]) @ steps
                before[at] = state / state.sum(axis=1, keepdims=True)
                at = (of_text + chunks)[chunks > i] - i
                state = np.einsum("nij,nj->ni", across[at], after[at]) @ steps.T
                after[at - 1] = state / state.sum(axis=1, keepdims=True)
        ahead, back = forward_backward(odds, live, steps, before, after)
        both = (ahead * back).reshape(total * CHUNK, count)[cell]
        return both / both.sum(axis=1, keepdims=True)


def forward_backward(odds, live, steps, before, after) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward values of sequences side by side, given what lies around them."""
    ahead, back = np.empty_like(odds), np.empty_like(odds)
    state = before * odds[:, 0]
    for i in range(odds.shape[1]):
        state = state if i == 0 else (state @ steps) * odds[:, i]
        state = state / state.sum(axis=1, keepdims=True)
        ahead[:, i] = state
    state = after
    for i in range(odds.shape[1] - 1, -1, -1):
        back[:, i] = state
        new = (state * odds[:, i]) @ steps.T
        state = np.where(live[:, i, None], new / new.sum(axis=1, keepdims=True), state)
    return ahead, back


def _sequences(words: Words, label: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Places and labels of training sequences; in half of them another text goes on after a cut."""
    count = label.max() + 1
    of_label = [np.nonzero(label[words.row] == i)[0] for i in range(count)]
    sides = []
    for _ in range(2):
        language = rng.integers(0, count, SEQUENCES)
        begin = np.array([of_label[i][rng.integers(len(of_label[i]))] for i in language])
        sides.append((begin[:, None] + np.arange(LENGTH)) % len(words.row))
    cut = np.where(rng.random(SEQUENCES) < 0.5, rng.integers(1, LENGTH, SEQUENCES), LENGTH)
    places = np.where(np.arange(LENGTH) < cut[:, None], *sides)
    return places, label[words.row[places]]


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit a model on texts and the language of each."""
    names = sorted(set(languages))
    count = len(names)
    label = np.array([names.index(x) for x in languages], np.int64)
    block = next(blocks(pa.array(texts, pa.string()), limit=2**62), None)
    words = read_words(block) if block else None
    if words is None or not len(words.row):
        return LanguageModel([], *[np.zeros(0)] * 5)
    heard = np.isin(np.arange(count), label[words.row])  # a language needs at least one word
    names, label = [n for n, h in zip(names, heard) if h], (np.cumsum(heard) - 1)[label]
    count = len(names)

    seen = np.bincount(words.used * count + label[words.row], minlength=len(words.hash) * count).reshape(-1, count)
    share = seen / np.bincount(label[words.row], minlength=count)
    typical = (seen.sum(axis=1) >= 5) & (share.max(axis=1) >= 0.8 * share.sum(axis=1))
    model = LanguageModel(names, np.zeros((1 << WEIGHT_BITS, count)), words.hash[typical],
                          share[typical].argmax(axis=1), np.zeros((count + 1, count)), np.zeros((count, count)))
    entry = model.entry(words.hash)
    rng = np.random.default_rng(11)
    places, truth = _sequences(words, label, rng)
    squares = [np.full(x.shape, 1e-3) for x in (model.weights, model.lexicon, model.switch)]
    ones = np.ones((1, count))
    for _ in range(PASSES):
        for part in np.array_split(rng.permutation(SEQUENCES), 16):
            used, wanted = words.used[places[part]], np.eye(count)[truth[part]]
            scores = model.scores(words, entry)[used]
            odds, steps = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(model.switch)
            ahead, back = forward_backward(odds, np.ones(used.shape, bool), steps, ones, ones.repeat(len(part), 0))
            expected = ahead * back
            expected /= expected.sum(axis=2, keepdims=True)
            pairs = ahead[:, :-1, :, None] * steps * (odds * back)[:, 1:, None]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            missing = (wanted - expected).reshape(-1, count)
            per_word = np.stack([np.bincount(used.reshape(-1), missing[:, i], len(words.hash)) for i in range(count)], 1)
            slopes = [np.stack([np.bincount(keys, values[:, i], size) for i in range(count)], 1) for keys, values, size in (
                (words.feature, per_word[words.owner], 1 << WEIGHT_BITS), (entry, per_word, count + 1))]
            slopes.append(np.einsum("nti,ntj->ij", wanted[:, :-1], wanted[:, 1:]) - pairs.sum(axis=(0, 1)))
            for weights, square, slope in zip((model.weights, model.lexicon, model.switch), squares, slopes):
                slope = slope / len(part)
                square += slope**2
                weights += 0.2 * slope / np.sqrt(square)
    model.weights = model.weights.astype(np.float32)
    return model


def fit_languages(labelled: DataFrame, *, text: str = "text", language: str = "lang",
                  texts: int = TEXTS) -> LanguageModel:
    """A model fitted on up to ``texts`` texts of each language, chosen by hash.

    Rows with a null text or language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 2 * texts / n))])
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (rows.where(chance < share[F.col("lang")]).withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= texts).orderBy("lang", "n").collect())
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def label_languages(docs: DataFrame, model: LanguageModel, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang_pred``, ``score`` and ``stretches`` of every row.

    ``lang_pred`` is the language of most words, each counted by its probability, and ``score`` its
    share of them.  ``stretches`` lists the parts of the text in one language: ``start`` and ``end``
    in characters, and ``lang``.  A text that is null or has no letter is ``und`` with score 0 and no
    stretches, and so is every text if the model knows no language.  Repeated rows are labelled alike.
    """
    stretch = "array<struct<start: long, end: long, lang: string>>"
    # A text without letters goes to the model as null.
    docs = docs.select(F.col(id).alias("id"), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))
    if not model.languages:
        return docs.select(F.col("id").alias(id), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast(stretch).alias("stretches"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        names = pa.array([*known.languages, "und"])
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = read_words(block)
                chance = known.probabilities(known.scores(words, known.entry(words.hash))[words.used], words.row)
                mass = np.stack([np.bincount(words.row, c, block.rows) for c in chance.T], axis=1)
                total = mass.sum(axis=1)
                best = np.where(total > 0, mass.argmax(axis=1), len(known.languages))
                score = np.minimum(mass.max(axis=1) / np.maximum(total, 1), 1)
                label = chance.argmax(axis=1)
                new = np.nonzero(first_of_run(label) | first_of_run(words.row))[0]
                last = np.r_[new[1:], len(label)][:len(new)] - 1
                chars = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80)]
                offset = chars[block.bounds[words.row[new]]]
                parts = pa.StructArray.from_arrays([
                    pa.array(chars[words.starts[new]] - offset), pa.array(chars[words.ends[last]] - offset),
                    names.take(pa.array(label[new]))], ["start", "end", "lang"])
                edges = np.searchsorted(words.row[new], np.arange(block.rows + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows), names.take(pa.array(best)), pa.array(score),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), parts)],
                    ["id", "lang_pred", "score", "stretches"])

    found = docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, lang_pred string, "
                                 f"score double, stretches {stretch}")
    return found.withColumnRenamed("id", id)
