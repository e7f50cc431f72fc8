"""Personal data in texts, and the words around it that give it away.

Patterns find addresses and numbers. Then the corpus tells which words disclose
them: a word whose appearance tells nearly for certain that a protected value
stands on one of the lines around it is sanitised in all documents. All work is
done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.sources.storage import ensure_checkpoint_dir

#: Patterns by kind. Each starts only where its leftmost match can start, and never steps back
#: into what it has read, so that long runs of letters or digits take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"\p{L}+"
#: So many lines above and below a value can hold words that disclose it.
NEAR = 2
#: Surroundings differ if the value's own line or so many lines above and below it differ: more than a signature has.
APART = 5
#: Up to so many disclosing words are sent to every executor.
FEW_WORDS = 1_000_000
_SPANS = "array<struct<start:int,end:int>>"


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c: c.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 1, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def find_spans(text: Column, pattern: Column | str, valid=lambda match: F.lit(True)) -> Column:
    """Start and end, in characters, of the leftmost non-overlapping matches that are ``valid``."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match")
    )
    none = F.array().cast(_SPANS)

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(F.coalesce(part["match"], F.lit("")))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        good = part["match"].isNotNull() & valid(part["match"])
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern) if not isinstance(pattern, Column) else F.rlike(text, pattern), found).otherwise(none)


def _without_addresses(text: Column) -> Column:
    """The text without e-mail addresses, the only protected values with letters."""
    return F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)


def _surroundings(text: Column, spans: Column) -> Column:
    """Each found value with the lines around it, the number of the first of them, and a hash of its surroundings."""

    def around(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        head = F.substring(text, F.lit(1), span["start"])
        tail = F.substring(text, span["end"] + 1, F.length(text))

        def lines(n: int) -> Column:
            around = F.concat(F.substring_index(head, "\n", -n - 1), F.lit(" "), F.substring_index(tail, "\n", n + 1))
            return _without_addresses(around)

        before = F.substring_index(head, "\n", -NEAR - 1)
        above = F.substring(head, F.lit(1), F.length(head) - F.length(before))
        first = F.length(above) - F.length(F.replace(above, F.lit("\n"), F.lit("")))
        around = F.xxhash64(lines(0), lines(APART))
        return F.struct(value.alias("entity"), first.alias("first"), lines(NEAR).alias("lines"), around.alias("around"))

    return F.transform(spans, around)


def _words_by_line(text: Column) -> Column:
    lines = F.split(_without_addresses(text), "\n")
    return F.flatten(F.transform(lines, lambda x: F.array_distinct(F.regexp_extract_all(x, F.lit(WORD), F.lit(0)))))


def disclosing_words(contexts: DataFrame, docs: DataFrame, disclosure: float = 0.9, support: int = 3) -> DataFrame:
    """Pairs of a protected value and a word that reveals it: (``entity``, ``word``).

    ``contexts`` has the surroundings of each value. A word and a value meet on
    every line with the word that is at most ``NEAR`` lines from the value. The
    word discloses the value if their pointwise mutual information is at least
    ``disclosure`` times the information that the value is near, and if they
    meet on ``support`` lines that differ in text or surroundings, so that
    copies of one text prove nothing. For the same reason, values with fewer than
    ``support`` different surroundings are left out.
    """
    often = contexts.groupBy("entity").agg(F.count_distinct("around").alias("n")).where(F.col("n") >= support)
    near = (
        contexts.join(often.select("entity"), "entity")
        .select("doc_id", "entity", "first", "around", F.posexplode(F.split("lines", "\n")).alias("line", "said"))
        .groupBy("doc_id", "entity", (F.col("first") + F.col("line")).alias("line"))
        .agg(F.min("around").alias("around"), F.min("said").alias("said"))
    )
    entities = near.groupBy("entity").agg(F.count("*").alias("n_near"))
    words = F.explode(F.array_distinct(F.regexp_extract_all("said", F.lit(WORD), F.lit(0))))
    pairs = (
        near.select("entity", F.xxhash64("around", "said").alias("place"), words.alias("word"))
        .groupBy("entity", "word")
        .agg(F.count("*").alias("n_both"), F.count_distinct("place").alias("n_places"))
        .where(F.col("n_places") >= support)
    )
    totals = docs.select(F.explode(_words_by_line(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    n = docs.agg(F.sum(F.size(F.split("text", "\n"))).cast("double").alias("n")).first()["n"] or 1.0
    shared = F.log(F.col("n_both") * n / (F.col("n_word") * F.col("n_near")))
    return (
        pairs.join(totals, "word")
        .join(entities, "entity")
        .where(shared >= disclosure * F.log(F.lit(n) / F.col("n_near")))
        .select("entity", "word")
    )


def find_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Where the texts have any of the words, outside of addresses: (``doc_id``, ``term``)."""
    words = words.select("word").distinct().checkpoint()
    words = F.broadcast(words) if words.count() <= FEW_WORDS else words
    said = docs.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(_without_addresses(F.col("text")), F.lit(WORD), F.lit(0)))).alias("word"))
    holders = said.join(words, "word", "left_semi").groupBy("doc_id").agg(F.array_join(F.collect_set("word"), "|").alias("words"))
    # An address is matched as a whole, so that no word is found within it.
    pattern = F.concat(F.lit(PATTERNS["email"] + r"|(?<!\p{L})(?:"), "words", F.lit(r")(?!\p{L})"))
    return docs.join(holders, "doc_id").select(
        "doc_id", find_spans(F.col("text"), pattern, lambda match: ~F.contains(match, F.lit("@"))).alias("term")
    )


def find_personal_data(docs: DataFrame, disclosure: float = 0.9, support: int = 3) -> DataFrame:
    """Find personal data in every whole text.

    Returns ``doc_id`` and, for each kind of ``PATTERNS`` and for ``term``, an
    array of ``start`` and ``end`` in characters, ordered by start. IP parts are
    at most 255, cards pass the Luhn check, phones have 8 to 15 digits. ``term``
    holds the words that disclose a value anywhere (see ``disclosing_words``),
    wherever they stand.
    A null or empty text has none. Rows without a ``doc_id`` are left out; other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    text = F.col("text")
    found = docs.select(
        "doc_id", "text", *[find_spans(text, p, lambda m, k=k: _valid(k, m)).alias(k) for k, p in PATTERNS.items()]
    )
    found = found.select("doc_id", *PATTERNS, _surroundings(text, F.concat(*PATTERNS)).alias("around")).checkpoint()
    contexts = found.select("doc_id", F.inline("around"))
    telling = disclosing_words(contexts, docs, disclosure, support)
    terms = find_words(docs, telling)
    return found.drop("around").join(terms, "doc_id", "left").withColumn("term", F.coalesce("term", F.array().cast(_SPANS)))


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Put ``[EMAIL]``, ``[TERM]`` and so on in place of the found spans.

    Returns all columns of ``docs``. Where spans overlap, the one that starts
    first is replaced, the longer one at equal starts.
    """

    def named(kind: str) -> Column:
        name = F.lit(f"[{kind.upper()}]").alias("name")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("last"), name))

    cuts = spans.select("doc_id", F.array_sort(F.concat(*map(named, [*PATTERNS, "term"]))).alias("cuts"))
    joined = docs.select(F.struct("*").alias("row"), "doc_id").join(cuts, "doc_id", "left")
    text = F.col("row.text")

    def step(state: Column, cut: Column) -> Column:
        more = F.concat(state["done"], F.substring(text, state["at"] + 1, cut["start"] - state["at"]), cut["name"])
        free = cut["start"] >= state["at"]
        return F.struct(F.when(free, -cut["last"]).otherwise(state["at"]).alias("at"), F.when(free, more).otherwise(state["done"]).alias("done"))

    clean = F.aggregate(
        "cuts",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        step,
        lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    return joined.select(*[F.coalesce(clean, text).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _named_spans(kind: str) -> Column:
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in the whole ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def listed(*kinds: str) -> Column:
        return F.concat_ws(",", *[_named_spans(kind) for kind in kinds])

    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(listed(*PATTERNS), 256).alias("base_sha256"),
        listed(*PATTERNS, "term").alias("spans"),
    )
