"""Readable quality rules, learned from labelled documents.

Sequential covering learns a decision list: one rule after another, each a few
thresholds on counts and shares, grown on one part of the sample and pruned on
the other. The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.llm.grading import graded_sample
from finrec.llm.words import text_blocks, whole_texts, window_hashes, word_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_telling"]

#: What rules may test. Shares are per word or character, so that long texts are judged alike.
MEASURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "n_telling": "n_telling",
}

Rule = list[tuple[str, bool, float]]


@lru_cache(maxsize=2)
def _stem_automaton(stems: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for stem in stems:
        automaton.add_word(stem)
    automaton.make_automaton()
    return automaton


def _word_starts(text: str, stems: tuple[str, ...]) -> int:
    """How many words of ``text`` start with one of ``stems``."""
    return sum(end < n or not text[end - n].isalpha() for end, n in _stem_automaton(stems).iter(text))


def text_counts(docs: DataFrame, stems: tuple[str, ...] = ()) -> DataFrame:
    """Count what the rules look at, in every whole text.

    Words are what lies between ASCII white space. Returns the other columns of
    ``docs`` than ``text``, and: ``n_words``; ``word_chars``, their characters;
    ``n_symbols``, characters out of ``#*$%&|<>``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in three-word
    windows that the text has twice or more; ``n_capitals``, letters A to Z;
    ``n_telling``, words that start with one of ``stems``. A null or empty text
    has zeros.
    """
    kept = [c for c in docs.columns if c != "text" and c not in COUNTS]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            hashes, first = word_hashes(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            windows = window_hashes(hashes, 3)
            inside = owner[: len(windows)] == owner[2:] if len(windows) else np.zeros(0, bool)
            _, which, times = np.unique(
                np.stack([owner[: len(windows)][inside].astype(np.uint64), windows[inside]], axis=1).view("u8,u8").ravel(),
                return_inverse=True,
                return_counts=True,
            )
            covered = np.zeros(len(hashes), bool)
            repeated = np.flatnonzero(inside)[times[which.ravel()] > 1]
            for i in range(3):
                covered[repeated + i] = True
            out = {
                "n_words": np.diff(first),
                "word_chars": [len(t.translate(None, b" \t\n\r\x0b\x0c").decode()) for t in texts],
                "n_symbols": [len(t) - len(t.translate(None, b"#*$%&|<>")) for t in texts],
                "n_dup_lines": [_repeated_lines(t) for t in texts],
                "n_repeat_words": np.bincount(owner[covered], minlength=len(texts)),
                "n_capitals": [len(t) - len(t.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")) for t in texts],
                "n_telling": [_word_starts(t.decode().lower(), stems) if stems else 0 for t in texts],
            }
            arrays = [rows.column(c) for c in kept] + [pa.array(out[c], pa.int64()) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *COUNTS])

    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + [f"{c} long" for c in COUNTS])
    return docs.select(*kept, "text").mapInArrow(count, schema)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def telling_stems(sample: DataFrame, letters: int = 4, least: int = 8, precision: float = 0.9) -> tuple[str, ...]:
    """Word beginnings that occur almost only in rejected documents (``grade`` 0).

    A stem counts from ``least`` rejected documents on, and if at least
    ``precision`` of the documents that have it are rejected.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    stems = F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) >= letters), lambda w: F.substring(w, 1, letters)))
    counts = sample.select("grade", F.explode(stems).alias("stem")).groupBy("stem")
    counts = counts.agg(F.count("*").alias("n"), F.sum(F.when(F.col("grade") == 0, 1).otherwise(0)).alias("bad"))
    return tuple(r["stem"] for r in counts.where((F.col("bad") >= least) & (F.col("bad") >= precision * F.col("n"))).orderBy("stem").collect())


def _matches(rule: Rule, columns: dict[str, np.ndarray], size: int) -> np.ndarray:
    held = np.ones(size, bool)
    for name, above, limit in rule:
        held &= columns[name] >= limit if above else columns[name] < limit
    return held


def _grow(columns: dict[str, np.ndarray], bad: np.ndarray, longest: int = 3) -> Rule:
    """Add the threshold with the best information gain until the rule is pure."""
    rule: Rule = []
    held = np.ones(len(bad), bool)
    while len(rule) < longest and (held & ~bad).any():
        p, n = (held & bad).sum(), (held & ~bad).sum()
        best: tuple[float, tuple[str, bool, float] | None] = (1e-9, None)
        for name, values in columns.items():
            limits = np.unique(np.quantile(values[held], np.linspace(0, 1, 65)))
            order = np.sort(values[held & bad]), np.sort(values[held & ~bad])
            for above in (True, False):
                inside = [np.searchsorted(x, limits) for x in order]
                if above:
                    inside = [len(x) - i for x, i in zip(order, inside, strict=True)]
                a, b = inside
                gain = a * (np.log2(np.maximum(a, 1e-9) / np.maximum(a + b, 1e-9)) - np.log2(p / (p + n)))
                i = int(np.argmax(np.where(a > 0, gain, -1)))
                if a[i] and gain[i] > best[0]:
                    best = float(gain[i]), (name, above, float(limits[i]))
        if best[1] is None:
            break
        rule.append(best[1])
        held &= _matches([best[1]], columns, len(bad))
    return rule


def learn_rules(columns: dict[str, np.ndarray], bad: np.ndarray, growing: np.ndarray, precision: float = 0.9, most: int = 12) -> list[Rule]:
    """Rules for rejection, in order, by sequential covering.

    The ``growing`` examples grow a rule; the others prune it from the
    end and accept it only if at least ``precision`` of what it covers there is
    bad. Covered examples then leave. Ends at the first rule that is not accepted.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while len(rules) < most and (left & growing & bad).any() and (left & ~growing & bad).any():
        grown = _grow({k: v[left & growing] for k, v in columns.items()}, bad[left & growing])
        test, truth = {k: v[left & ~growing] for k, v in columns.items()}, bad[left & ~growing]

        def worth(rule: Rule, test=test, truth=truth) -> float:
            held = _matches(rule, test, len(truth))
            return float((held & truth).sum() - 9 * (held & ~truth).sum()) if rule else 0.0

        rule = max((grown[:i] for i in range(1, len(grown) + 1)), key=worth, default=[])
        held = _matches(rule, test, len(truth))
        if not rule or not (held & truth).sum() or (held & truth).sum() < precision * held.sum():
            break
        rules.append(rule)
        left &= ~_matches(rule, columns, len(bad))
    return rules


def as_column(rules: list[Rule]) -> Column:
    """Whether a document stays, as one ordered conditional expression over ``COUNTS``."""
    verdict = None
    for rule in rules:
        test = F.lit(True)
        for name, above, limit in rule:
            value = F.expr(MEASURES[name]).cast("double")
            test &= value >= limit if above else value < limit
        verdict = F.when(test, F.lit(False)) if verdict is None else verdict.when(test, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def apply_rules(docs: DataFrame, labels: DataFrame, rejected: Column, sample_size: int = 10_000) -> DataFrame:
    """Learn rules on labelled documents and judge all of ``docs`` by them.

    ``rejected`` says of each row of ``labels`` whether its document is bad; at
    most ``sample_size`` of them are used. Returns ``doc_id``, the counts,
    ``base_failed`` (fewer than 50 words, or more than half of them in repeated
    windows) and ``kept``. Without usable labels only the base rule decides.
    Null and empty texts fail it. Rows without a ``doc_id`` are left out.
    """
    docs = whole_texts(docs)
    sample = graded_sample(docs, labels, F.when(rejected, 0).otherwise(1), sample_size)
    # A third of the sample only judges what the rest suggests, word beginnings included.
    sample = sample.withColumn("grows", F.pmod(F.xxhash64("doc_id"), F.lit(3)) < 2)
    stems = telling_stems(sample.where("grows"))
    measured = text_counts(sample, stems).orderBy("doc_id")
    rows = measured.select("grade", "grows", *[F.expr(e).cast("double").alias(m) for m, e in MEASURES.items()]).toArrow()
    rules = learn_rules({m: rows[m].to_numpy() for m in MEASURES}, rows["grade"].to_numpy() == 0, rows["grows"].to_numpy().astype(bool))
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (
        text_counts(docs, stems)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & as_column(rules))
    )


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table by rules learned from ``labels``."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where("toxic is not null and quality is not null")
    return apply_rules(spark.read.parquet(f"{base_dir}/documents.parquet"), labels, F.expr("toxic = 1 or quality = 0")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_capitals", "n_telling"
    )
