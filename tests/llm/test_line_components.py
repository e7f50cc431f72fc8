"""Repeated lines against comparing every two lines."""

from __future__ import annotations

import random

import pytest

from finrec.llm import fuzzy_lines


def shingles(line: str) -> set[str]:
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


@pytest.mark.parametrize("seed", [1, 2])
def test_kept_lines_equal_brute_force(spark, seed):
    """Invented lines with copies and edits, in a table whose other columns have clashing names."""
    rng = random.Random(seed)
    base = ["".join(rng.choices("abcdefgh ", k=rng.randint(1, 90))) for _ in range(60)]
    texts = {}
    for doc_id in range(80):
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = rng.choice(base)
            if rng.random() < 0.4 and line:
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice("xyz") + line[at + 1 :]
            lines.append(line)
        texts[doc_id] = "\n".join(lines)
    texts |= {100: None, 101: "", 102: "only here 12345", 103: "\n \n"}
    first: dict[str, tuple[int, int]] = {}
    for doc_id, text in texts.items():
        for number, line in enumerate((text or "").split("\n")):
            if line.strip():
                first.setdefault(line, (doc_id, number))
    group = {line: line for line in first}

    def root(line):
        while group[line] != line:
            line = group[line]
        return line

    for a in first:
        for b in first:
            if a < b and 10 * len(shingles(a) & shingles(b)) >= 8 * len(shingles(a) | shingles(b)):
                group[root(a)] = root(b)
    kept = {min(first[x] for x in first if root(x) == r) for r in map(root, first)}
    rows = [(i, t, i, "x", 5, "r", i) for i, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, _id long, _kept string, _rest int, row string, kept long").repartition(4)
    got = {r.doc_id: r for r in fuzzy_lines.dedup_lines(table).collect()}
    assert set(got) == set(texts)
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        want = [x for i, x in enumerate(lines) if not x.strip() or (doc_id, i) in kept]
        assert got[doc_id].text == (None if text is None else "\n".join(want)), doc_id
        assert got[doc_id].n_removed == len(lines) - len(want) and got[doc_id]._id == doc_id == got[doc_id].kept
