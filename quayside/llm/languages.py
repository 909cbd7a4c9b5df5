"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF weights of hashed character n-grams.  Document frequencies come from all
training documents.  The classifier is fitted with follow-the-regularised-leader and elastic-net
penalties on a bounded sample, taken evenly from every language, and its probabilities are
calibrated by a temperature on documents that it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import record_batch

FEATURES = 1 << 15
#: Labelled documents that the classifier is fitted on, at most, and the share kept for calibration.
SAMPLE, CALIBRATION = 3000, 0.2
#: Learning rate, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 0.02, 0.01, 3
UNDETERMINED = "und"
#: Characters whose n-grams are hashed at a time.
HASHED = 1 << 18


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def term_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram of one to three characters occurs; None without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    if not (codes != 32).any():
        return None
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for a in range(0, len(codes), HASHED):
        part = codes[a:a + HASHED + 2]
        h = part[:HASHED] * np.uint32(2654435761)
        for k in range(1, 4):
            counts += np.bincount(h >> np.uint32(17), minlength=FEATURES)
            if k < 3:
                h = (h[:len(part) - k] ^ part[k:k + len(h)]) * np.uint32(2246822519 + 2 * k)
    return counts


def _weights(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that occur and their TF-IDF weights, scaled to length one."""
    at = np.flatnonzero(counts)
    x = np.log1p(counts[at]) * idf[at]
    return at, x / np.sqrt((x**2).sum())


class Classifier:
    """Multinomial logistic regression, fitted one document at a time."""

    def __init__(self, names: list[str]) -> None:
        self.names, self.temperature = names, 1.0
        self._z, self._n = np.zeros((FEATURES, len(names))), np.zeros((FEATURES, len(names)))
        self.weights = np.zeros((FEATURES, len(names)))

    def _current(self, at: np.ndarray) -> np.ndarray:
        z = self._z[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(self._n[at])) / ALPHA + L2))

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self._current(at)
        error = softmax(x @ w)
        error[label] -= 1
        g = x[:, None] * error
        n = self._n[at]
        self._z[at] += g - (np.sqrt(n + g**2) - np.sqrt(n)) / ALPHA * w
        self._n[at] = n + g**2

    def finish(self, held_back: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        """Settle the weights, and the temperature under which held-back labels are likeliest."""
        self.weights = self._current(np.arange(FEATURES))
        scores = [(x @ self.weights[at], label) for at, x, label in held_back]
        loss = lambda t: -sum(np.log(softmax(s / t)[label] + 1e-12) for s, label in scores)
        self.temperature = min(np.geomspace(0.05, 5, 60), key=loss) if scores else 1.0
        del self._z, self._n

    def predict(self, at: np.ndarray, x: np.ndarray) -> tuple[str, float]:
        p = softmax(x @ self.weights[at] / self.temperature)
        best = int(np.argmax(p))
        return self.names[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max())
    return e / e.sum()


def fitted(train: DataFrame) -> tuple[Classifier | None, np.ndarray]:
    """A classifier and inverse document frequencies learned from ``doc_id``, ``text``, ``lang``."""
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts = term_counts(text)
                if counts is not None:
                    seen += counts > 0
                    n += 1
        at = np.flatnonzero(seen)
        yield record_batch(feature=np.append(at, -1), n=np.append(seen[at], n))

    # FEATURES rows at most
    found = {r.feature: r.n for r in train.select("text").mapInArrow(frequencies, "feature long, n long")
             .groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    n_docs = found.pop(-1, 0)
    idf = np.full(FEATURES, np.log(1 + n_docs) + 1)
    if found:
        idf[list(found)] = np.log((1 + n_docs) / (1 + np.array(list(found.values())))) + 1

    # A language's documents are thinned by hash first, to about twice what the sample can take.
    order = F.xxhash64("doc_id")
    sizes = train.groupBy("lang").agg((2 * SAMPLE / F.count("*")).alias("share"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    chosen = (train.select("doc_id", "lang").join(sizes, "lang")
                   .where(F.pmod(order, F.lit(1 << 20)) < F.col("share") * (1 << 20))
                   .withColumn("turn", turn).where(F.col("turn") <= SAMPLE)
                   .orderBy("turn", "lang").limit(SAMPLE).select("doc_id"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, lang, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "lang", "text"))):
                counts = term_counts(text)
                if counts is not None:
                    at, x = _weights(counts, idf)
                    rows.append((i, lang, at.astype("<u2").tobytes(), x.astype("<f4").tobytes()))
            i, lang, at, x = zip(*rows) if rows else [()] * 4
            yield record_batch(doc_id=pa.array(i, pa.int64()), lang=pa.array(lang, pa.string()),
                               features=pa.array(at, pa.binary()), x=pa.array(x, pa.binary()))

    rows = sorted(train.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "lang", "text")
                  .mapInArrow(examples, "doc_id long, lang string, features binary, x binary").collect())
    if not rows:
        return None, idf
    model = Classifier(sorted({r.lang for r in rows}))
    data = [(np.frombuffer(r.features, "<u2").astype(np.int64), np.frombuffer(r.x, "<f4").astype(np.float64),
             model.names.index(r.lang)) for r in rows]
    rnd = np.random.default_rng(0)
    order = rnd.permutation(len(data))
    held_back, order = order[:int(CALIBRATION * len(data))], order[int(CALIBRATION * len(data)):]
    for _ in range(EPOCHS):
        for k in rnd.permutation(order):
            model.learn(*data[k])
    model.finish([data[k] for k in held_back])
    return model, idf


def identified(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.

    The classifier learns from the rows where ``learn_from`` holds and ``lang`` is not null;
    predictions see the text alone.  ``lang_pred`` is a learned language, or ``und`` with score 0
    if the text is null or has no letter, or if nothing could be learned.  ``score`` is the
    calibrated probability.  Repeated rows and rows without an id are predicted like any other;
    other columns are ignored; an empty table gives an empty result.
    """
    train = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    shared = docs.sparkSession.sparkContext.broadcast(fitted(train))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, idf = shared.value
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                counts = term_counts(text) if model else None
                found.append((UNDETERMINED, 0.0) if counts is None else model.predict(*_weights(counts, idf)))
            yield record_batch(doc_id=batch.column("doc_id"), lang_pred=pa.array([x for x, _ in found], pa.string()),
                               score=pa.array([x for _, x in found], pa.float64()))

    return docs.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")
