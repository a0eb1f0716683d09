"""Document quality from random-indexing word vectors and a small calibrated neural network.

Every term has a sparse random index vector; a term's word vector adds up the index vectors of the terms that
stand beside it in the training texts. A document is the mean of its words' vectors. Besides frequent words,
terms are word forms ("Aa***", "A!!"), which also cover words never seen before, and two marks for repetition.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import named, with_computed

SIZE = 48
SAME, AGAIN = "<same word>", "<same pair>"
LOWER, UPPER, DIGITS = re.compile(r"[^\W\d_A-Z]+"), re.compile(r"[A-Z]+"), re.compile(r"\d+")


def form(word: str) -> str:
    """The word's shape: runs of capitals, other letters and digits become A, a and 0. Of over eight signs, only the kinds count."""
    shape = DIGITS.sub("0", LOWER.sub("a", UPPER.sub("A", word)))
    return shape if len(shape) <= 8 else "many " + "".join(sorted(set(shape)))


def index_vector(term: str) -> np.ndarray:
    """Eight random signs in a vector of zeros, fixed by the term."""
    rng = np.random.default_rng(zlib.crc32(term.encode()))
    vector = np.zeros(SIZE, np.float32)
    vector[rng.choice(SIZE, 8, replace=False)] = rng.choice([-1, 1], 8)
    return vector / np.sqrt(8, dtype=np.float32)


@dataclass
class WordVectors:
    """Word vectors of the frequent words and of all word forms of the training texts."""

    rows: dict[str, int]
    table: np.ndarray
    known: object = field(default=None, repr=False)

    @classmethod
    def learn(cls, texts: list[str], least: int = 20, window: int = 2) -> WordVectors:
        counts: Counter[str] = Counter()
        for text in texts:
            counts.update(text.split())
        forms_of = {w: "\0" + form(w) for w in counts}
        for word, n in list(counts.items()):
            counts[forms_of[word]] += n
        terms = [SAME, AGAIN, "\0", *sorted(t for t, n in counts.items() if n >= least)]
        rows = {t: i for i, t in enumerate(terms)}
        index = np.stack([index_vector(t) for t in terms])
        form_row = {w: rows.get(f, 2) for w, f in forms_of.items()} | {"": 2}
        near = np.array([i for i, t in enumerate(terms) if t[0] == "\0"])  # word forms, the neighbours that count
        place = np.zeros(len(terms), np.int64)
        place[near] = np.arange(len(near))
        counted = np.zeros(len(terms) * len(near))
        block: list[str] = []
        for k, text in enumerate(texts, 1):
            block += [*text.split(), ""]
            if len(block) > 200_000 or k == len(texts):
                forms = np.array([form_row[w] for w in block], np.int64)
                own = np.array([rows.get(w, 2) for w in block], np.int64)
                for gap in range(1, window + 1):
                    for here, there in ((slice(gap, None), slice(None, -gap)), (slice(None, -gap), slice(gap, None))):
                        for ids in (own, forms):
                            counted += np.bincount(ids[here] * len(near) + place[forms[there]], minlength=len(counted))
                block = []
        beside = counted.reshape(len(terms), len(near))
        context, seen = (beside @ index[near]).astype(np.float32), 1 + beside.sum(1)
        vectors = index + context / seen[:, None]
        table = np.stack([v + (vectors[rows.get("\0" + form(t), 2)] if i > 2 and t[0] != "\0" else 0) for i, (t, v) in enumerate(zip(terms, vectors, strict=True))])
        return cls(rows, table.astype(np.float32))

    def __getstate__(self) -> dict:
        return {"rows": self.rows, "table": self.table, "known": None}

    def row(self, word: str) -> int:
        found = self.rows.get(word)
        return found if found is not None else self.rows.get("\0" + form(word), 2)

    def pool(self, text: str | None) -> np.ndarray:
        """Mean vector of the text's words, the shares of repeated words and word pairs, and the text's length."""
        if self.known is None:
            self.known = lru_cache(100_000)(self.row)
        words = (text or "").split()
        n = len(words)
        if not n:
            return np.zeros(SIZE + 3, np.float32)
        mean = np.zeros(SIZE, np.float32)
        ids = np.fromiter(map(self.known, words), np.int64, n)
        for i in range(0, n, 65_536):
            mean += self.table[ids[i:i + 65_536]].sum(0)
        keys = np.fromiter(map(hash, words), np.int64, n)
        same = int((keys[1:] == keys[:-1]).sum())
        again = n - 1 - len(np.unique(keys[1:] * 31 + keys[:-1])) if n > 1 else 0
        mean += same * self.table[0] + again * self.table[1]
        return np.concatenate((mean / n, [3 * same / n, 3 * again / n, np.log1p(n) / 8])).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors, two layers of weights, and the temperature that calibrates the probabilities."""

    words: WordVectors
    layers: list[np.ndarray]
    centre: np.ndarray
    spread: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], hidden: int = 16, steps: int = 400, penalty: float = 1e-3) -> QualityModel:
        """Train on four fifths of the texts and set the temperature on the rest."""
        words = WordVectors.learn(texts)
        x = np.stack([words.pool(t) for t in texts]).astype(np.float64) if texts else np.zeros((1, SIZE + 3))
        y = np.array(labels if texts else [1], np.float64)
        rng = np.random.default_rng(5)
        centre, spread = x.mean(0), x.std(0) + 0.05
        layers = [rng.normal(0, 0.2, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.2, hidden), np.zeros(1)]
        model = cls(words, layers, centre, spread)
        held = rng.random(len(y)) < 0.2 if len(y) >= 50 else np.zeros(len(y), bool)
        z, t = (x[~held] - centre) / spread, y[~held]
        first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
        for step in range(1, steps + 1):
            inner = np.tanh(z @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-(inner @ layers[2] + layers[3]))) - t) / len(t)
            back = np.outer(error, layers[2]) * (1 - inner**2)
            slopes = [z.T @ back + penalty * layers[0], back.sum(0), inner.T @ error + penalty * layers[2], error.sum(keepdims=True)]
            for w, g, a, b in zip(layers, slopes, first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= 0.02 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
        if held.any():
            raw = model.logits(x[held])
            loss = lambda c: np.logaddexp(0, -np.where(y[held] > 0, 1, -1) * raw / c).sum()
            model.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
        return model

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner = np.tanh((pooled - self.centre) / self.spread @ self.layers[0] + self.layers[1])
        return inner @ self.layers[2] + self.layers[3]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is of good quality."""
        pooled = np.stack([self.words.pool(t) for t in texts]) if texts else np.zeros((0, SIZE + 3))
        return 1 / (1 + np.exp(-self.logits(pooled) / self.temperature))


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Rows whose labels are never learnt from: every fifth checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> QualityModel:
    """Model fitted on at most ``sample`` labelled documents outside the held-out fold, taken in the order of a hash.

    Labels other than 0 and 1 and null ids are left out; of repeated labels of a document one counts.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    chosen = usable.groupBy("doc_id").agg(F.min("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most ``sample`` rows of two numbers, so the broadcast is bounded.
    rows = texts.join(F.broadcast(chosen), "doc_id").limit(sample).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return QualityModel.fit([r["text"] for r in rows], [r["label"] for r in rows])


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) of every whole text, null as empty, and ``predicted``: 1 from ``threshold`` on."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    compute = lambda texts: [pa.array(shared.value.score(texts.to_pylist()), pa.float64())]
    scored = with_computed(df, text, compute, "score double")
    return scored.select(*[named(c) for c in scored.columns if c.lower() != "predicted"],
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
