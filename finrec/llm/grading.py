"""Selection of documents by a quality model learned from graded examples.

The model is an ordinal regression with a cumulative logit link. All grades
share one weight per hashed text feature; ordered thresholds on the resulting
score separate them. It gives each document an expected grade and the
probability that it reaches the best grades.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.llm.words import text_blocks, whole_texts

BUCKETS = 1 << 18
_CORE = re.compile(r"\w+")
_SYMBOLS = re.compile(r"[^\w\s]+")


def _token_features(token: str) -> list[int]:
    """Buckets of a token's words, their first letters, its symbols and capitals."""
    words = _CORE.findall(token.lower())
    names = [f"w{w}" for w in words] + [f"p{w[:n]}" for w in words for n in (4, 5) if len(w) > n]
    names += [f"s{s}" for s in _SYMBOLS.findall(token)] + ["capitals"] * (len(token) > 3 and token.isupper())
    return [zlib.crc32(n.encode()) % BUCKETS for n in names]


class TextFeatures:
    """Distinct feature buckets of texts; remembers up to ``most`` tokens to save time.

    Besides its tokens, a text has a feature for each tenth of its word pairs that are repeats.
    """

    def __init__(self, most: int = 60_000):
        self.most, self.known = most, {}

    def __call__(self, text: str) -> np.ndarray:
        if len(self.known) > self.most:
            self.known.clear()
        known, tokens = self.known, text.split()
        pairs = len(set(zip(tokens, tokens[1:], strict=False))) if tokens else 0
        share = 10 * (len(tokens) - 1 - pairs) // len(tokens) if pairs else 0
        found = {zlib.crc32(b"repeated pairs %d" % i) % BUCKETS for i in range(1, share + 1)}
        for token in set(tokens):
            features = known.get(token)
            if features is None:
                features = known[token] = _token_features(token)
            found.update(features)
        return np.fromiter(found, np.int32, len(found))


@dataclass
class OrdinalModel:
    """``weights`` by feature bucket and the ordered ``thresholds`` between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """The probabilities of at least grade 1, 2, ... for each score."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(
    features: list[np.ndarray], grades: np.ndarray, n_grades: int, significance: float = 4.0, penalty: float = 1e-3, steps: int = 200
) -> OrdinalModel:
    """Fit by gradient steps with momentum and per-weight scaling over all examples.

    Only features whose mean grade differs from that of all examples by
    ``significance`` standard errors get a weight, so that the many words of a
    long text do not add up to a verdict by chance. Without examples every
    document is sure of the best grade.
    """
    if not len(features):
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.full(n_grades - 1, -40.0))
    flat = np.concatenate(features)
    owner = np.repeat(np.arange(len(features), dtype=np.int32), [len(f) for f in features])
    count = np.bincount(flat, minlength=BUCKETS)
    excess = np.bincount(flat, (grades - grades.mean())[owner], BUCKETS)
    telling = np.abs(excess) >= significance * np.sqrt(count * grades.var() + 1)
    flat, owner = flat[telling[flat]], owner[telling[flat]]
    below = np.array([(np.sum(grades < k) + 0.5) / (len(grades) + 1) for k in range(1, n_grades)])
    first = np.log(below / (1 - below))
    # The thresholds are the first one and the logarithms of the gaps after it.
    x = np.concatenate([np.zeros(BUCKETS), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, gaps = x[:BUCKETS], np.exp(x[BUCKETS + 1 :])
        thresholds = x[BUCKETS] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(owner, weights[flat], len(features))
        levels = np.concatenate([np.zeros((len(grades), 1)), _sigmoid(thresholds - scores[:, None]), np.ones((len(grades), 1))], axis=1)
        upper, lower = levels[rows, grades + 1], levels[rows, grades]
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.zeros((len(grades), n_grades + 1))
        slope[rows, grades + 1] -= upper * (1 - upper) / chance
        slope[rows, grades] += lower * (1 - lower) / chance
        by_threshold = slope[:, 1:-1].mean(axis=0)
        gradient = np.concatenate([
            np.bincount(flat, (1 - upper - lower)[owner], BUCKETS) / len(grades) + penalty * weights,
            [by_threshold.sum()],
            np.cumsum(by_threshold[::-1])[::-1][1:] * gaps,
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        x = x - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
    thresholds = x[BUCKETS] + np.concatenate([[0], np.cumsum(np.exp(x[BUCKETS + 1 :]))])
    return OrdinalModel(x[:BUCKETS].astype(np.float32), thresholds)


def graded_sample(docs: DataFrame, labels: DataFrame, grade: Column, size: int) -> DataFrame:
    """``doc_id``, ``text`` and ``grade`` of at most ``size`` labelled documents, chosen by a hash."""
    chosen = (
        labels.select("doc_id", grade.cast("int").alias("grade"))
        .where("doc_id is not null and grade is not null")
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_grades(sample: DataFrame, n_grades: int) -> OrdinalModel:
    """Fit the model on a bounded sample with ``text`` and ``grade`` (0 is worst)."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures()
        for rows, texts in text_blocks(batches):
            found = [features(t.decode()).tobytes() for t in texts]
            yield pa.RecordBatch.from_pydict({"grade": rows.column("grade"), "features": pa.array(found, pa.binary())})

    rows = sample.select("text", "grade").mapInArrow(hashed, "grade int, features binary").toArrow()
    found = [np.frombuffer(f, np.int32) for f in rows["features"].to_pylist()]
    return fit_ordinal(found, rows["grade"].to_numpy().astype(np.int64), n_grades)


def grade_texts(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """Grade every text of ``docs``.

    Returns ``doc_id``, ``expected_grade``, ``p_best`` (the probability of the
    best grade) and ``kept``, whether that is at least ``least``. A text without
    a word (null, empty) has the worst grade for certain. Rows without a
    ``doc_id`` are left out; other columns are ignored.
    """

    def graded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures()
        for rows, texts in text_blocks(batches):
            scores = np.array([model.weights[features(t.decode())].sum(dtype=float) for t in texts])
            tails = model.tails(scores) * np.array([bool(t.strip()) for t in texts])[:, None]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id"), "expected_grade": tails.sum(axis=1), "p_best": tails[:, -1], "kept": tails[:, -1] >= least}
            )

    return (
        whole_texts(docs)
        .mapInArrow(graded, "doc_id long, expected_grade double, p_best double, kept boolean")
    )


#: Grades of the label table: 0 toxic, 1 poor, 2 good.
LABEL_GRADE = "case when toxic = 1 then 0 when quality = 0 then 1 when quality = 1 then 2 end"


def quality_grades(spark: SparkSession, base_dir: str, sample_size: int = 10_000) -> DataFrame:
    """Grade the whole ``documents`` table with a model fitted on ``labels``.

    At most ``sample_size`` labelled documents are used for fitting.
    """
    return _graded(spark, spark.read.parquet(f"{base_dir}/documents.parquet"), base_dir, sample_size)


def _graded(spark: SparkSession, docs: DataFrame, base_dir: str, sample_size: int) -> DataFrame:
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    sample = graded_sample(docs, labels, F.expr(LABEL_GRADE), sample_size)
    return grade_texts(docs, fit_grades(sample, 3))


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str, sample_size: int = 10_000) -> DataFrame:
    """Keep the documents that probably have the best grade."""
    good = _graded(spark, docs, base_dir, sample_size).where("kept").select("doc_id")
    return docs.join(good, "doc_id", "left_semi")
