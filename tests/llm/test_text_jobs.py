"""Small invented documents against plain Python versions of each job."""

from __future__ import annotations

import random
import textwrap

import numpy as np
import pytest
from tokenizers import Tokenizer

from finrec.llm import benchmarks, fuzzy_lines, grading, licences, near_copies, packing, passages, personal_data, rules, token_files
from finrec.llm.graph import connected_components
from finrec.llm.tokens import WordTokenizer, tokenizer_file

SCHEMA = "doc_id long, text string, id long, n_removed int, band string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, a shared passage, a very long one, blanks and nulls."""
    base, shared = prose(1, 120), " ".join(prose(2, 60))
    rows = {1: " ".join(base), 2: " ".join(base), 3: " ".join(["other", *base[1:]]), 4: None, 5: "", 6: " \n\t ", 7: "one two"}
    rows |= {8: "one  two", 9: " ".join(prose(9, 30)) + "\n" + shared, 10: shared + " é\n" + " ".join(prose(10, 25))}
    return rows | {11: " ".join(prose(11, 20_000)), 12: "x" * 50_000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as a table with clashing column names, out of order, and a row without an id."""
    rows = [(i, t, 7, None, None) for i, t in sorted(texts.items(), reverse=True)]
    return spark.createDataFrame([*rows, (None, "no id", 1, 1, "b")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_equal_brute_force(docs, texts):
    seen, want = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i : i + 13]), doc_id) < doc_id:
                gone.update(range(i, i + 13))
        want[doc_id] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.dedup_passages(docs, slices=5).collect()}
    assert got == want
    assert got[2][1] == 120 and got[10][1] == 59  # the last shared word has a character more there


def test_factors_cross_borders():
    start, end = passages.factors(np.array([0, 1, 1, 0, 0, 1, 0, 0, 0, 0, 1], bool), 3)
    assert list(zip(start, end, strict=True)) == [(1, 8), (10, 13)]


def test_near_copies_equal_brute_force(docs, texts):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    got = {r.doc_id: r for r in near_copies.near_copy_groups(docs).collect()}
    assert set(got) == set(texts)
    for i, own in sets.items():
        alike = {frozenset(s) for s in sets.values() if s != own and s and len(s & own) >= 0.8 * len(s | own)}
        assert got[i].n_links == len(alike), i
        assert got[i].n_copies == (sum(s == own for s in sets.values()) if own else 1)
    assert [got[i].group_id for i in (1, 2, 3, 7, 8, 9)] == [1, 1, 1, 7, 7, 9]


def test_pruning_needs_more_matches_for_more_values():
    needed = near_copies.least_matches(100, 20, 0.8, 1e-4)
    assert needed == sorted(needed) and 50 < needed[-1] < 80


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (41, 50), (9, 9), (None, 1)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {i: 0 for i in range(31)} | {40: 40, 41: 40, 50: 40}


def test_fuzzy_lines(spark):
    line = " ".join(prose(3, 40))
    rows = [(2, f"{line}\nown words of two\n\nown words of two"), (1, f"first\n{line}"), (3, line[:-1] + "z"), (4, None), (5, "")]
    table = spark.createDataFrame([(i, t, 1, 9, "b") for i, t in rows] + [(None, "first", 1, 9, "b")], SCHEMA)
    got = {r.doc_id: (r.text, r.n_removed) for r in fuzzy_lines.dedup_lines(table).collect()}
    assert got[1] == (f"first\n{line}", 0) and got[2] == ("own words of two\n", 2) and got[3] == ("", 1)
    assert got[4] == (None, 0) and got[5] == ("", 0) and got[None] == ("first", 0)


def test_short_lines_that_differ_in_one_character(spark):
    lines = [" ".join(prose(i, 20))[:60] for i in range(20)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(x[:30] + "#" + x[31:] for x in lines))]
    got = {r.doc_id: r.n_removed for r in fuzzy_lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 20}


def test_bands_miss_few_lines_at_the_threshold():
    assert (1 - 0.8**fuzzy_lines.ROWS) ** fuzzy_lines.BANDS < 0.001


def test_best_fit_is_that_of_single_pieces():
    rng = random.Random(5)
    lengths = sorted((rng.randint(1, 64) for _ in range(3000)), reverse=True)
    free: list[int] = []
    for length in lengths:
        fitting = [(f, i) for i, f in enumerate(free) if f >= length]
        if fitting:
            free[min(fitting)[1]] -= length
        else:
            free.append(64 - length)
    plan = packing.best_fit({n: lengths.count(n) for n in set(lengths)}, 64)
    assert len({s for _, a, b, s0, m, _ in plan for s in range(s0, s0 + -(-(b - a) // m))}) == len(free)


def test_packing_and_token_files_round_trip(docs, texts, tmp_path):
    definition = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    packed = packing.pack_pieces(packing.token_pieces(docs, definition, 256), 256)
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    for i, ids in want.items():
        assert [x for r in rows if r.doc_id == i for x in np.frombuffer(r.ids, "<u4")] == ids
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    sequences = packing.join_sequences(packed).collect()
    assert sum(len(r.ids) for r in sequences) == 4 * sum(map(len, want.values()))

    files = token_files.write_token_files(docs, str(tmp_path / "ids"), definition)
    start = 0
    for row in token_files.read_token_files(files).orderBy("doc_id").collect():
        assert row.start == start and list(np.frombuffer(row.ids, "<u4")) == want[row.doc_id]
        start += len(want[row.doc_id])
    name = files.first().file
    file = token_files.TokenFile(name)
    assert list(file.read(0)) == want[int(file.doc_ids[0])]
    damaged = bytearray(open(name, "rb").read())
    damaged[int(file.start[1]) - 1] ^= 255
    (tmp_path / "damaged.zst").write_bytes(damaged)
    with pytest.raises(Exception):
        token_files.TokenFile(str(tmp_path / "damaged.zst")).read(0)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_whole_text_ids(name):
    odd = ["", " ", "a  b", " a", "a ", "a\n b", "Don't  stop'll 12 345!?", "É́ ẞ  x", "a  b", "<|endoftext|> x", "a <|endoftext|> b<|endoftext|>c", "\x1c!\x1c !"]
    own, plain = WordTokenizer(tokenizer_file(name), 5), Tokenizer.from_str(tokenizer_file(name))
    for text, ids in zip(odd * 2, own.encode(odd, 2) + own.encode(odd, 2), strict=True):
        assert list(ids) == plain.encode(text, add_special_tokens=False).ids + [2], repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_of_plain_letters_go_straight_to_the_model(name):
    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer, self.seen = tokenizer, []

        def encode_batch_fast(self, words, **more):
            self.seen += words
            return self.tokenizer.encode_batch_fast(words, **more)

    text = "Größe thanre, edble\nErhand; it's naïve. a1 ÀÉ! x\ny.\nZ"
    own, plain = WordTokenizer(tokenizer_file(name), 100), Tokenizer.from_str(tokenizer_file(name))
    own.tokenizer = Watched(plain)
    assert own.encode([text], 2)[0].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]
    assert set(own.tokenizer.seen) == {" it's", " a1"}


def test_words_are_whole_where_a_token_was_added_inside_them():
    plain = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    plain.add_tokens(["anre"])
    text = "thanre anre, edble"
    assert WordTokenizer(plain.to_str(), 100).encode([text], 2)[0].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]


def test_edited_benchmark_items_are_found(spark):
    item = " ".join(prose(4, 40))
    edited = item[:50] + "#" + item[52:120] + item[121:]
    rows = [(1, "Intro. " + item.upper() + " end"), (2, "x " + edited), (3, item[: len(item) // 2]), (4, None), (5, ""), (None, item)]
    table = spark.createDataFrame([(i, t, 1, 1, "b") for i, t in rows], SCHEMA)
    items = spark.createDataFrame([(7, item), (8, None), (9, "short"), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.distance) for r in benchmarks.benchmark_matches(table, items, block_chars=10).collect()}
    assert got == {(1, 7, 0), (2, 7, 3)}
    assert benchmarks.benchmark_matches(table, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    rows = [(1, "Q: What is  2 + 2?"), (2, "what is 2 + 3?"), (3, "an art"), (4, "a start"), (5, "arts")]
    items = spark.createDataFrame([(1, "What is 2 + 2?"), (2, "art"), (3, " ")], "item_id long, text string")
    found = benchmarks.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 0), (3, 2, 0)]


def test_items_of_all_lengths_are_found_within_their_edits(spark):
    """Items of 5 to 60 characters, with up to three characters changed, against a search of every pair."""
    rng = random.Random(8)
    items = {n: "".join(rng.choices("abcdefgh", k=n)) for n in range(5, 61)}
    texts = {}
    for n, item in items.items():
        for edits in range(4):
            at = rng.sample(range(n), edits)
            texts[10 * n + edits] = "x. " + "".join("#" if i in at else c for i, c in enumerate(item)) + " y"
    want = {(d, n) for d, t in texts.items() for n, item in items.items() if benchmarks.least_distance(item, t) <= n // 20 and (n >= 20 or item in t.split())}
    docs, table = (spark.createDataFrame(list(x.items()), f"{name} long, text string") for x, name in ((texts, "doc_id"), (items, "item_id")))
    assert {(r.doc_id, r.item_id) for r in benchmarks.benchmark_matches(docs, table).collect()} == want


def test_least_distance_equals_dynamic_programming():
    rng = random.Random(6)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text):
                row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
        assert benchmarks.least_distance(item, text) == min(row)


def test_personal_data_and_its_words(spark):
    """All persons, addresses and numbers here are invented."""
    lines = [f"Ask {w} Zebrafink at ann.b@mail.example.com now" for w in ("kindly", "today", "again", "maybe")]
    rows = [(1, "\n".join(lines)), (2, "ip 10.0.0.300 or 10.0.0.30, card 4111 1111 1111 1111, not 4111111111111112"), (3, "é +44 20 7946 0958.")]
    rows += [(4, None), (5, ""), (6, "\n".join(["now then Ask at " + " ".join(prose(i, 5)) for i in range(60)])), (7, "1" * 20_000)]
    table = spark.createDataFrame([(i, t, 1, 1, "b") for i, t in rows] + [(None, "x@y.z", 1, 1, "b")], SCHEMA)
    found = personal_data.find_personal_data(table)
    got = {r.doc_id: r for r in found.collect()}
    text = dict(rows)
    named = {i: [(k, text[i][s.start : s.end]) for k in (*personal_data.PATTERNS, "term") for s in r[k]] for i, r in got.items()}
    assert named[1] == [("email", "ann.b@mail.example.com")] * 4 + [("term", "Zebrafink")] * 4
    assert named[2] == [("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111")]
    assert named[3] == [("phone", "+44 20 7946 0958")]
    assert all(not named[i] for i in (4, 5, 6, 7))
    named_alike = table.selectExpr("*", "1 as _id", "2 as _cuts", "3 as cuts", "4 as row")
    cleaned = personal_data.sanitise(named_alike, found)
    assert cleaned.columns == named_alike.columns and {(r._id, r._cuts, r.cuts, r.row) for r in cleaned.collect()} == {(1, 2, 3, 4)}
    clean = {r.doc_id: r.text for r in cleaned.collect()}
    assert clean[1].startswith("Ask kindly [TERM] at [EMAIL] now\n") and clean[4] is None and clean[None] == "x@y.z"


def test_names_near_an_address_are_found_everywhere(spark):
    """Names above an address disclose it, also in texts without the address. All persons here are invented."""
    rows = [(i, " ".join(prose(i, 9)) + "\nKim Zebrafink\nSales\nkim@mail.example.com") for i in range(4)]
    rows += [(4, "Then Zebrafink called."), (5, "\n".join("Sales of " + " ".join(prose(50 + i, 5)) for i in range(90)))]
    rows += [(i, "one text\nOld Quagga\nq@mail.example.com") for i in range(6, 12)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    terms = {r.doc_id: [rows[r.doc_id][1][s.start : s.end] for s in r.term] for r in found}
    assert terms == {i: ["Kim", "Zebrafink"] if i < 4 else ["Zebrafink"] if i == 4 else [] for i in range(12)}


def test_grades_separate_held_out_texts():
    rng = np.random.default_rng(3)
    make = grading.TextFeatures()
    grades = rng.integers(0, 3, 900)
    extra = {0: "vile", 1: "%%%", 2: "fine"}
    found = [make(" ".join(prose(i, 60)) + f" {extra[g]}") for i, g in enumerate(grades)]
    model = grading.fit_ordinal(found[:600], grades[:600], 3)
    tails = model.tails(np.array([model.weights[f].sum() for f in found[600:]]))
    assert np.all(np.diff(model.thresholds) > 0)
    assert np.mean(np.round(tails.sum(axis=1)) == grades[600:]) > 0.95


def test_grading_and_rules_without_labels(docs, nothing, texts):
    labels = nothing.selectExpr("doc_id", "id as toxic")
    sample = grading.graded_sample(docs, labels, labels["toxic"], 10)
    graded = {r.doc_id: r for r in grading.grade_texts(docs, grading.fit_grades(sample, 3)).collect()}
    assert set(graded) == set(texts) and graded[1].kept and not graded[4].kept and not graded[6].kept
    judged = {r.doc_id: r for r in rules.apply_rules(docs, labels, labels["toxic"] == 1).collect()}
    assert judged[1].kept and judged[7].base_failed and not judged[4].kept and judged[11].n_words == 20_000


def test_rules_are_learned_in_order():
    rng = np.random.default_rng(4)
    a, b = rng.random(3000), rng.random(3000)
    bad = (a > 0.8) | ((b < 0.2) & (a > 0.5))
    found = rules.learn_rules({"a": a, "b": b}, bad, np.arange(3000) % 3 < 2)
    caught = np.any([rules._matches(r, {"a": a, "b": b}, 3000) for r in found], axis=0)
    assert np.mean(caught == bad) > 0.97 and len(found) <= 4


def test_licences_are_inherited_from_the_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    rows = [("LICENSE", apache), ("a/b/COPYING", "Intro\n" + mit), ("a/b/c/x.py", "code"), ("a/y.py", None), ("a/b/z.py", f"# {apache}\ncode")]
    rows += [("w.txt", "we need a licence to fish in this river every year"), (None, mit)] + [(f"q{i}", "plain words of the day") for i in range(30)]
    files = spark.createDataFrame([(p, t, "x") for p, t in rows], "path string, text string, licence string")
    got = {r.path: (r.licence, r.licence_dir) for r in licences.scan_licences(files, spark.createDataFrame(licences.NOTICES, licences.NOTICE_SCHEMA)).collect()}
    assert got["a/b/c/x.py"] == ("MIT", "a/b") and got["a/y.py"] == ("Apache-2.0", "") and got["a/b/z.py"] == ("Apache-2.0", None)
    assert got["w.txt"] == ("Apache-2.0", "") and None not in got


def test_wrapped_headers_and_licence_texts(spark):
    """Headers with line breaks and comment signs, older versions, and whole texts under a made-up copyright line."""

    def header(notice: str, sign: str, width: int) -> str:
        lines = textwrap.wrap(notice + " See the file for details.", width)
        return "\n".join(f"{sign} {x}" for x in ["Copyright 2020 Nobody", *lines]) + "\nimport os\nprint(os.name)\n" * 9

    rows = [(f"{licence}/{i}.py", header(notice, sign, 40 + i)) for i, (licence, notice) in enumerate(licences.HEADERS) for sign in "#*"]
    rows += [(f"{licence}/{name}", "Copyright 2020 Nobody\n\n" + text) for licence, text in licences.TEXTS for name in ("LICENSE", "copy.txt")]
    rows += [("none/a.txt", "Licensed under the Apache License, Version 1.1."), ("none/b.txt", "you can use this work as you like")]
    rows += [(f"none/q{i}", "plain words of the day") for i in range(30)]
    files = spark.createDataFrame(rows, "path string, text string")
    found = licences.scan_licences(files, spark.createDataFrame(licences.NOTICES, licences.NOTICE_SCHEMA)).collect()
    wrong = [(r.path, r.licence, r.score) for r in found if (r.licence or "none") != r.path.split("/")[0] or r.licence_dir]
    assert len(found) == len({p for p, _ in rows}) and not wrong


def test_empty_tables(nothing, spark, tmp_path):
    definition = tokenizer_file("byte_bpe_50k.json")
    notices = spark.createDataFrame(licences.NOTICES, licences.NOTICE_SCHEMA)
    for result in (
        passages.dedup_passages(nothing),
        near_copies.near_copy_groups(nothing),
        fuzzy_lines.dedup_lines(nothing),
        packing.pack_pieces(packing.token_pieces(nothing, definition)),
        token_files.read_token_files(token_files.write_token_files(nothing, str(tmp_path), definition)),
        personal_data.find_personal_data(nothing),
        licences.scan_licences(nothing.selectExpr("band as path", "text"), notices),
    ):
        assert result.count() == 0
