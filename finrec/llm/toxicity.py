"""Scores of how likely a text is toxic, from boosted trees over a few dense measures.

A lexicon of telling words and word beginnings is learned from labelled texts
in any language. The measures say how densely a text uses them, how close they
stand to words that address the reader, and how much of it is capitals,
exclamation marks and disguised spelling. Isotonic regression turns the trees'
scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.llm.grading import graded_sample
from finrec.llm.words import text_blocks, whole_texts
from finrec.sources.storage import ensure_checkpoint_dir

#: Words that address the reader, in English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tuyo usted ustedes vosotros vuestro tuo tua voi vostro você vocês teu".split()
)
#: Letters that digits and signs stand for in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
STEMS = (4, 5, 6, 7)
NEAR = 5

_LETTERS = re.compile(r"[^\W\d_]+")
_INSIDE = re.compile(r"(?<=[^\W\d_])[\d@$!|*._-]+(?=[^\W\d_])")
_STRETCHED = re.compile(r"(.)\1\1+")


def terms(token: str) -> set[str]:
    """The words of a token in small letters, and their beginnings (marked by a ``*``)."""
    words = _LETTERS.findall(token.lower())
    return {*words, *(f"{w[:n]}*" for w in words for n in STEMS if len(w) > n)}


def _unmasked(token: str) -> str:
    """The token without disguise: signs for letters, letters apart or repeated."""
    plain = _INSIDE.sub(lambda m: re.sub(r"[*._-]", "", m[0].translate(DISGUISES)), token)
    return _STRETCHED.sub(r"\1", plain)


class Measures:
    """The dense measures of texts, given a lexicon of telling terms and their weights.

    Remembers up to ``most`` tokens to save time.
    """

    def __init__(self, lexicon: dict[str, float], most: int = 200_000):
        self.lexicon, self.most = lexicon, most
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {"": 0}
        self.rows = np.zeros((1, 9))

    def _token(self, token: str) -> tuple[float, ...]:
        weight = max((self.lexicon.get(t, 0.0) for t in terms(token)), default=0.0)
        plain = _unmasked(token)
        hidden = 0.0 if plain == token or weight else max((self.lexicon.get(t, 0.0) for t in terms(plain)), default=0.0)
        letters = sum(map(str.isalpha, token))
        return (
            1.0,
            float(max(weight, hidden) > 0),
            max(weight, hidden),
            float(hidden > 0),
            float(token.lower().strip(".,;:!?'\"()") in SECOND_PERSON),
            float(letters > 1 and token.isupper()),
            float(token.count("!") + token.count("?")),
            float(len(token) - letters),
            float(plain != token),
        )

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """One row of measures per text; a text without a word has zeros only."""
        if len(self.place) > self.most:
            self._forget()
        split = pc.utf8_split_whitespace(pa.array(texts, pa.binary()).cast(pa.large_string()))
        border = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        known = coded.dictionary.to_pylist()
        new = [t for t in known if t not in self.place]
        if new:
            self.place.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.rows = np.concatenate([self.rows, np.array([self._token(t) for t in new])])
        places = np.fromiter(map(self.place.__getitem__, known), np.int64, len(known))
        tokens = self.rows[places[coded.indices.to_numpy()]] if len(known) else np.zeros((0, 9))
        owner = np.repeat(np.arange(len(texts)), np.diff(border))
        sums = np.stack([np.bincount(owner, column, len(texts)) for column in tokens.T], axis=1)
        strongest = np.zeros(len(texts))
        np.maximum.at(strongest, owner, tokens[:, 2])
        telling, address = np.flatnonzero(tokens[:, 1]), np.flatnonzero(tokens[:, 4])
        close = np.zeros(len(telling), bool)
        if len(address):
            after = np.searchsorted(address, telling)
            for side in (address[np.minimum(after, len(address) - 1)], address[np.maximum(after - 1, 0)]):
                close |= (np.abs(side - telling) <= NEAR) & (owner[side] == owner[telling])
        near = np.bincount(owner[telling], close, len(texts))
        words = np.maximum(sums[:, 0], 1)
        return np.column_stack([np.log1p(sums[:, [0, 1, 3]]), strongest, near, sums[:, 1:] / words[:, None]])


def learned_lexicon(sample: DataFrame, least: int = 4, significance: float = 3.0) -> list[dict[str, float]]:
    """Terms that toxic texts have far more often than others, with log odds as weights.

    ``sample`` has ``text``, ``grade`` (1: toxic) and ``half`` (0 or 1). Returns three
    lexicons: for the texts of half 0 (learned from half 1), for those of half 1,
    and for new texts (learned from all), so that no text is measured by terms
    that it helped to choose. A term needs ``least`` toxic texts and an excess of
    ``significance`` standard errors.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            found: dict[str, list[int]] = {}
            for text, grade, half in zip(texts, rows.column("grade").to_pylist(), rows.column("half").to_pylist(), strict=True):
                for term in set().union(*map(terms, set(text.decode().split()))):
                    found.setdefault(term, [0, 0, 0, 0])[2 * half + grade] += 1
            counts = np.array(list(found.values()), np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *map(pa.array, counts.T)], ["term", "c0", "t0", "c1", "t1"])

    names = ["c0", "t0", "c1", "t1"]
    totals = sample.groupBy("half", "grade").count().collect()
    n = np.zeros(4)
    for row in totals:
        n[2 * row["half"] + row["grade"]] = row["count"]
    rows = sample.select("text", "grade", "half").mapInArrow(counted, "term string, c0 long, t0 long, c1 long, t1 long")
    table = rows.groupBy("term").agg(*[F.sum(c).alias(c) for c in names]).where(f"t0 + t1 >= {int(least)}").toArrow()
    by_term, counts = table["term"].to_pylist(), np.stack([table[c].to_numpy() for c in names], axis=1)
    lexicons = []
    for used in ((0, 0, 1, 1), (1, 1, 0, 0), (1, 1, 1, 1)):
        (clean, toxic), (all_clean, all_toxic) = ((x * used).reshape(*x.shape[:-1], 2, 2).sum(axis=-2).T for x in (counts, n))
        share = all_toxic / max(1, all_clean + all_toxic)
        excess = (toxic - share * (clean + toxic)) / np.sqrt(share * (1 - share) * (clean + toxic) + 1)
        weight = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
        good = np.flatnonzero((toxic >= min(least, 1 + all_toxic // 10)) & (excess >= significance) & (weight > 1))
        lexicons.append({by_term[i]: float(weight[i]) for i in good})
    return lexicons


def _measured(docs: DataFrame, lexicons: list[dict[str, float]], columns: str) -> DataFrame:
    """Adds ``measures``; ``docs`` has ``text`` and ``half``, the lexicon to use."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measures = [Measures(lexicon) for lexicon in lexicons]
        for rows, texts in text_blocks(batches):
            half = rows.column("half").to_numpy()
            found = np.stack([m(texts) for m in measures])[half, np.arange(len(texts))]
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
            kept = [c for c in rows.schema.names if c not in ("text", "half")]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), lists], [*kept, "measures"])

    return docs.mapInArrow(measure, f"{columns}, measures array<double>")


class ToxicityModel:
    """A lexicon, and the trees and the calibration that score its measures.

    Without trees (labels of one kind only, or none), every text gets the score ``share``.
    """

    def __init__(self, lexicon: dict[str, float], stages: PipelineModel | None, share: float):
        self.lexicon, self.stages, self.share = lexicon, stages, share


def _with_chance(trees, measured: DataFrame) -> DataFrame:
    scored = trees.transform(measured.withColumn("features", array_to_vector("measures")))
    return scored.withColumn("chance", vector_to_array("probability")[1])


def fit_toxicity(sample: DataFrame, trees: int = 30, depth: int = 4, seed: int = 11) -> ToxicityModel:
    """Fit on a bounded sample with ``doc_id``, ``text`` and ``grade`` (1: toxic, 0: not).

    Three quarters of the texts grow the trees, and the rest calibrates them.
    """
    key = F.xxhash64("doc_id", F.lit(seed))
    sample = sample.where("text is not null").dropDuplicates(["text"]).withColumns(
        {"half": F.pmod(key, F.lit(2)).cast("int"), "label": F.col("grade").cast("double"), "part": F.pmod(F.shiftright(key, 8), F.lit(4)).cast("int")}
    ).checkpoint()
    counts = {r["grade"]: r["count"] for r in sample.groupBy("grade").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    if len(counts) < 2:
        return ToxicityModel({}, None, share)
    lexicons = learned_lexicon(sample)
    rows = _measured(sample.select("text", "half", "label", "part"), lexicons[:2], "label double, part int").coalesce(4).checkpoint()
    grown = rows.where("part > 0").withColumn("features", array_to_vector("measures"))
    if grown.select("label").distinct().count() < 2:
        return ToxicityModel({}, None, share)
    booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=5, subsamplingRate=0.8, seed=seed)
    model = booster.fit(grown)
    curve = IsotonicRegression(featuresCol="chance", predictionCol="score").fit(_with_chance(model, rows.where("part = 0")).select("label", "chance"))
    return ToxicityModel(lexicons[2], PipelineModel([model, curve]), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (probability of being toxic) and ``predicted`` (1 from ``least`` on) of every text.

    Null and empty texts are scored by their measures, which are all zero.
    Rows without a ``doc_id`` are left out; other columns are ignored.
    """
    texts = whole_texts(docs, F.lit(0).alias("half"))
    if model.stages is None:
        scored = texts.withColumn("score", F.lit(float(model.share)))
    else:
        trees, curve = model.stages.stages
        scored = curve.transform(_with_chance(trees, _measured(texts, [model.lexicon], "doc_id long")).drop("prediction"))
    return scored.select("doc_id", F.col("score").cast("double"), (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str, sample_size: int = 20_000) -> DataFrame:
    """Score the whole ``documents`` table with a model fitted on ``labels``.

    A quarter of the documents, told by a checksum of their ids and marked
    ``held_out``, never takes part in fitting. At most ``sample_size``
    labelled documents of the others do.
    """
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out)
    model = fit_toxicity(graded_sample(docs, labels, F.col("toxic"), sample_size))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
