"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon of insults is learned from labelled texts. The words of a clause around an insult are
mapped to symbols and run through small transducers for target, threat, negation and reported
speech; together they say how the insult is meant. A document's score is a logistic function of
its matched clauses by meaning, so one insult that is denied or quoted weighs less than several
that are aimed at someone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.words import as_long, hash_spans, hash_words, slices

MAX_LABELLED = 100_000
MAX_LEXICON = 5_000
STEM_BYTES = 5
REACH = 4  # words over which a target or a negation acts

INSULT, TARGET, THREAT, NEGATION, REPORT = range(1, 6)

# Words that the transducers react to, in English, German, French and Spanish.
SYMBOLS = {
    TARGET: "you your you're he she they them du dich dein ihr euch sie vous votre tu toi ton usted tú ustedes vosotros",
    THREAT: "kill hurt destroy beat burn die shoot töten umbringen schlagen tuer frapper brûler matar golpear quemar",
    NEGATION: "not no never isn't aren't nicht kein keine nie pas jamais non nunca jamás tampoco",
    REPORT: "said says called wrote quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}

# Each transducer: (state, symbol) to the next state. Unlisted pairs keep the state.
TRANSDUCERS = {
    "threatened": {(0, THREAT): 1},
    "reported": {(0, REPORT): 1},
    "negated": {(0, NEGATION): 1},
    "aimed": {(0, TARGET): 1},
}
FADING = ("negated", "aimed")  # back to state 0 after REACH words
MEANINGS = ("plain", "aimed", "threatened", "negated", "reported")
N_FEATURES = len(MEANINGS) + 4

_CLAUSE_END = np.zeros(256, dtype=bool)
_CLAUSE_END[list(b".,;:!?")] = True


class Lexicon(NamedTuple):
    """Sorted hashes of insults, whole words and stems alike, and their weights."""

    hashes: np.ndarray
    weights: np.ndarray


def _grammar_words() -> dict[int, int]:
    found = {}
    for symbol, listed in SYMBOLS.items():
        raw = np.frombuffer(listed.encode(), dtype=np.uint8)
        found |= dict.fromkeys(hash_words(raw, np.array([0, len(raw)])).hashes.tolist(), symbol)
    return found


def _meaning(symbols: list[int], at: int) -> str:
    """Run the composed transducers over a clause; how the insult at ``at`` is meant.

    The order of MEANINGS decides between several: reported speech wins over negation, and so on.
    A target may also follow the insult.
    """
    result = "plain"
    for name, moves in TRANSDUCERS.items():
        state = since = 0
        for place, symbol in enumerate(symbols):
            if place == at + (REACH if name == "aimed" else 1):
                break
            state, since = (moves[state, symbol], 0) if (state, symbol) in moves else (state, since + 1)
            if name in FADING and since >= REACH and place < at:
                state = since = 0
        if state and MEANINGS.index(name) > MEANINGS.index(result):
            result = name
    return result


def _stripped(words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without closing punctuation, and whether a clause ends with the word."""
    end = words.end.copy()
    for _ in range(3):
        end -= (end - words.start > 1) & _CLAUSE_END[words.data[end - 1]]
    changed = np.flatnonzero(end < words.end)
    hashes = words.hashes.copy()
    hashes[changed] = hash_spans(words.data, words.start[changed], end[changed])
    return hashes, end


def _stems(words, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of words longer than a stem, and hashes of their stems (set apart from whole words)."""
    long = np.flatnonzero(end - words.start > STEM_BYTES)
    return long, ~hash_spans(words.data, words.start[long], words.start[long] + STEM_BYTES)


def _features(words, lexicon: Lexicon, grammar: dict[int, int], n: int) -> np.ndarray:
    """Matched clause weight by meaning, insults, distinct insults, their share of words, and their mean weight."""
    hashes, end = _stripped(words)
    weight = np.zeros(len(hashes))
    key = hashes.copy()
    if len(lexicon.hashes):
        long, stems = _stems(words, end)
        for rows, values in ((long, stems), (np.arange(len(hashes)), hashes)):
            spot = np.minimum(np.searchsorted(lexicon.hashes, values), len(lexicon.hashes) - 1)
            hit = lexicon.hashes[spot] == values
            weight[rows[hit]] = lexicon.weights[spot[hit]]
            key[rows[hit]] = values[hit]
    out = np.zeros((n, N_FEATURES))
    hits = np.flatnonzero(weight)
    text = np.searchsorted(words.first, hits, side="right") - 1
    closes = end < words.end
    for i, t in zip(hits.tolist(), text.tolist(), strict=True):
        # The clause, as far as the transducers can see from the insult.
        low, high = max(words.first[t], i - 12), min(words.first[t + 1], i + REACH + 1)
        before = np.flatnonzero(closes[low:i])
        low = low + before[-1] + 1 if len(before) else low
        after = np.flatnonzero(closes[i:high])
        high = i + after[0] + 1 if len(after) else high
        symbols = [grammar.get(h, 0) for h in hashes[low:high].tolist()]
        symbols[i - low] = INSULT
        out[t, MEANINGS.index(_meaning(symbols, i - low))] += weight[i]
    pairs = np.unique(np.stack([text.astype(np.uint64), key[hits]]), axis=1)[0].astype(np.int64) if len(hits) else text
    count = np.bincount(text, minlength=n)
    out[:, -4] = count
    out[:, -3] = np.bincount(pairs, minlength=n)
    out[:, -2] = 100 * count / np.maximum(np.diff(words.first), 1)
    out[:, -1] = out[:, : len(MEANINGS)].sum(axis=1) / np.maximum(count, 1)
    out[:, :-1] = np.log1p(out[:, :-1])
    return out


class Model(NamedTuple):
    """A lexicon and the logistic weights of the clause features; the bias comes last."""

    lexicon: Lexicon
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        x = features @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.append(np.full(len(w) - 1, 0.3), 1e-3)
        slope = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
    return w


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn insults and clause weights from ``labels`` (doc_id, toxic 0 or 1) and their ``docs``.

    Uses at most MAX_LABELLED labelled rows, those with the smallest hash of doc_id. Without
    labels of both kinds, every text scores 0.
    """
    sample = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    sample = sample.toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    ids, toxic = sample["doc_id"].to_numpy(), sample["toxic"].to_numpy()
    totals = np.bincount(toxic, minlength=2)
    nothing = Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    if not totals.all():
        return Model(nothing, np.append(np.zeros(N_FEATURES), -30.0))
    context = docs.sparkSession.sparkContext
    known = context.broadcast((ids, toxic))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ids, toxic = known.value
        for batch in batches:
            own = batch.column(0).to_numpy()
            spot = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            hit = ids[spot] == own
            picked, label = batch.filter(pa.array(hit)), toxic[spot[hit]]
            for at, to, data, bounds in slices(picked.column(1)):
                yield hash_words(data, bounds), label[at:to]

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, label in labelled(batches):
            hashes, end = _stripped(words)
            long, stems = _stems(words, end)
            text = np.repeat(np.arange(len(label)), np.diff(words.first)).astype(np.uint64)
            pairs = np.unique(np.stack([np.append(text, text[long]), np.append(hashes, stems)]), axis=1)
            h, inverse = np.unique(pairs[1], return_inverse=True)
            hit = np.bincount(inverse, weights=label[pairs[0].astype(np.int64)], minlength=len(h)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(as_long(h)), pa.array(hit), pa.array(np.bincount(inverse, minlength=len(h)) - hit)], names=["h", "bad", "good"])

    texts = docs.select("doc_id", "text")
    counts = texts.mapInArrow(presence, "h bigint, bad bigint, good bigint").groupBy("h").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    least = max(2, round(0.005 * totals[1]))

    def odds(bad: Column, good: Column) -> Column:
        w = F.log((bad + 0.5) / float(totals[1] + 1)) - F.log((F.greatest(good, F.lit(0)) + 0.5) / float(totals[0] + 1))
        return F.when((bad >= least) & (w >= 2.5), w).otherwise(0.0)

    # Each word's weight, and what it would be without one toxic or one clean text. Training texts are
    # looked at with the latter, as a new text is: its own odd words have no say in their weight.
    bad, good = F.col("bad"), F.col("good")
    weighed = counts.select("h", "bad", odds(bad, good).alias("w"), odds(bad - 1, good).alias("w1"), odds(bad, good - 1).alias("w0"))
    table = weighed.where("w0 > 0").orderBy(F.desc(F.col("w0") * F.sqrt("bad")), "h").limit(MAX_LEXICON).toPandas()
    table = table.assign(h=table["h"].to_numpy().view(np.uint64)).sort_values("h")
    lexicon, without_bad, without_good = (Lexicon(table["h"].to_numpy(), table[w].to_numpy()) for w in ("w", "w1", "w0"))
    shared = context.broadcast((without_good, without_bad))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = _grammar_words()
        for words, label in labelled(batches):
            clean, bad = (_features(words, lexicon, grammar, len(label)) for lexicon in shared.value)
            x = np.where(label[:, None] == 1, bad, clean)
            yield pa.RecordBatch.from_arrays([pa.array(label.astype(np.float64)), *[pa.array(x[:, k]) for k in range(N_FEATURES)]], names=["y", *names])

    names = [f"x{k}" for k in range(N_FEATURES)]
    rows = texts.mapInArrow(examples, "y double, " + ", ".join(f"{x} double" for x in names)).toPandas()
    return Model(lexicon, _logistic(rows[names].to_numpy(), rows["y"].to_numpy()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``score`` from 0 to 1; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = _grammar_words()
        for batch in batches:
            for at, to, data, bounds in slices(batch.column(1)):
                x = _features(hash_words(data, bounds), shared.value.lexicon, grammar, to - at)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), pa.array(shared.value.score(x))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at_text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = _grammar_words()
        for batch in batches:
            for at, to, data, bounds in slices(batch.column(at_text)):
                x = _features(hash_words(data, bounds), shared.value.lexicon, grammar, to - at)
                yield batch.slice(at, to - at).filter(pa.array(shared.value.score(x) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def score_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from labels outside the held-out fifth and score all ``docs``.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    scored = score(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
