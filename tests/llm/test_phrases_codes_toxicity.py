"""Phrase mining and vector codes against plain Python versions; held-out accuracy of toxicity scores."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from finrec.llm import phrases, toxicity, vector_codes


def brute_force_phrases(docs, support, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        rows = []
        for p, a in found.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            longer = [b for q, b in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1):
            out.add((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return out


def test_phrases_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["New", "york", "new", "the", "Étude", "of", "a*b", "#", "état", "city", " "]
    docs = [("".join(x for _ in range(rng.randint(0, 90)) for x in (rng.choice(vocabulary[: rng.randint(3, 11)]), rng.choice([" ", " ", "  ", "\t", ", ", "\r", "?!"]))), rng.choice(["en", "fr", None, "und"])) for _ in range(60)]
    docs += [(None, "en"), ("", None), ("no yes " * 4000, "fr"), ("word", "only"), *[("exact copy of it", "en")] * 40]
    table = spark.createDataFrame([(i, t, lang, 5, "x") for i, (t, lang) in enumerate(docs)], "doc_id long, text string, lang string, n long, phrase string").repartition(7)
    for support, most in ((3, 10_000), (12, 25)):
        got = {tuple(r) for r in phrases.top_phrases(table, support, most).collect()}
        assert got == brute_force_phrases(docs, support, most) and got
    assert phrases.top_phrases(table.limit(0)).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    n = 3 * 10**14 + 1
    rows = [("en", "a", 1, n + 7), ("en", "b", 1, n + 1), ("en", "a b", 2, n)]
    got = phrases.scored_phrases(spark.createDataFrame(rows, phrases.COUNTED)).collect()
    assert [r.score for r in got] == [2_000_000 * n // (2 * n + 8)]


def test_vector_codes_equal_brute_force(spark):
    rng = random.Random(8)
    vectors = {i: [rng.choice([0.25, -0.125, rng.gauss(0, 1), 900.7]) for _ in range(8)] for i in range(90)}
    vectors |= {90: vectors[3], 91: vectors[3], 92: [-131072.0] * 8, 93: [131071.0] * 8}
    odd = [(200, None), (201, [None] + [1.0] * 7), (202, [math.nan] * 8), (203, [math.inf] * 8), (204, []), (None, [1.0] * 8), (205, [1.0] * 4)]
    rows = [(i, v, None if (i or 0) % 5 == 0 else i % 3, "x") for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    usable = vector_codes.usable_vectors(table)
    books = vector_codes.fit_codebooks(usable, parts=4, entries=16, rounds=3)
    got = {r.vec_id: (r.code, r.error) for r in vector_codes.code_vectors(usable, books).collect()}

    cut = {i: [[math.floor(1024 * x) for x in v[2 * p : 2 * p + 2]] for p in range(4)] for i, v in vectors.items()}
    want_books = [[cut[i][p] for i in range(16)] for p in range(4)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(3):
        for p, book in enumerate(want_books):
            members = defaultdict(list)
            for own in cut.values():
                members[nearest(own[p], book)[1]].append(own[p])
            for k, points in members.items():
                book[k] = [sum(x) // len(points) for x in zip(*points, strict=True)]
    assert books.tolist() == want_books
    best = {i: [nearest(own[p], want_books[p]) for p in range(4)] for i, own in cut.items()}
    assert got == {i: ("".join(f"{k:02x}" for _, k in b), sum(d for d, _ in b)) for i, b in best.items()}


def test_exact_dots_beyond_53_bits():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(1 << 29), 1 << 29, (5, 6)), rng.integers(-(1 << 29), 1 << 29, (4, 6))
    assert vector_codes.exact_dots(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s, strict=True)) for s in b] for r in a]


@pytest.fixture(scope="module")
def remarks():
    """Remarks made up for the test: toxic ones insult the reader, sometimes in disguise."""
    rng = random.Random(6)
    plain = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(400)]
    insults = ["grumbo", "flazzer", "snurkel"]
    rows = []
    for i in range(1200):
        words, toxic = rng.choices(plain, k=rng.randint(8, 60)), int(rng.random() < 0.2)
        if toxic:
            word = rng.choice(insults)
            words[rng.randrange(len(words)) : 0] = ["you", word.replace("r", "r.") if i % 9 == 0 else word + rng.choice(["!", "", "s"])]
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxicity_held_out_accuracy(spark, remarks):
    table = spark.createDataFrame(remarks, "doc_id long, text string, grade int")
    model = toxicity.fit_toxicity(table.where("doc_id < 900"), trees=8)
    odd = [(5000, None), (5001, ""), (5002, " \n"), (None, "you grumbo"), (5003, "calm words " * 50_000)]
    new = spark.createDataFrame([(i, t, 1.0, "x") for i, t in [*[r[:2] for r in remarks if r[0] >= 900], *odd]], "doc_id long, text string, score double, label string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(new, model).collect()}
    assert set(got) == {*range(900, 1200), 5000, 5001, 5002, 5003}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    right = sum(got[i].predicted == y for i, _, y in remarks if i >= 900)
    assert right >= 290 and {got[i].predicted for i in (5000, 5001, 5002, 5003)} == {0}


def test_toxicity_without_examples_of_both_kinds(spark, remarks):
    table = spark.createDataFrame(remarks[:50], "doc_id long, text string, grade int")
    none = toxicity.fit_toxicity(table.where("grade = 0"))
    assert {r.score for r in toxicity.score_toxicity(table, none).collect()} == {0.0}
    assert toxicity.score_toxicity(table, toxicity.fit_toxicity(table.limit(0))).count() == 50
