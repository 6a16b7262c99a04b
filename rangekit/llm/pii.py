"""Personal data in texts: fixed formats, and identifiers found through the words around them.

Four formats are always found: e-mail addresses, IP addresses, payment cards and phone numbers. They then serve
as seeds. Patterns are a label in front of an identifier (`Customer no: 123-456`), and the one to three words before
it, after it and on both sides (`call 555 0142`). A pattern that surrounds enough known identifiers and little else is
trusted, what it surrounds becomes known in turn, and so on for a few rounds. Words that nearly always stand elsewhere
(`of`, `the`) make no pattern by themselves. Spans of trusted patterns have the kind `context`.

All of it is Spark SQL expressions; only hashes of patterns and identifiers, not texts, go through a shuffle. Offsets
count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.session import saved

KINDS = ["email", "ip", "card", "phone", "context"]
_LOCAL = "[A-Za-z0-9._%+-]"
#: Every pattern takes the longest match without stepping back, and starts only where a run of its first
#: characters starts or the last match ended, so that long runs are read once.
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])(?=(?:[0-9][ -]?){14})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a format to occur in it at all.
_HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}
#: What can be an identifier: a phone number, groups of digits, or a string without blanks that holds a digit or an at sign.
_RUN = r"\p{L}0-9@._%+/-"
IDENTIFIER = rf"""(?<![{_RUN}])(?:\+[0-9][ ().0-9-]{{4,30}}[0-9]|\(?[0-9]{{2,6}}(?:\)?[ .-]\(?[0-9]{{2,6}}){{1,8}}(?![\p{{L}}0-9])|(?=[\p{{L}}._%+/-]*+[0-9@])[{_RUN}]*[\p{{L}}0-9])"""
#: One or two words and a colon, equals sign or number sign, at the end of what stands before an identifier.
LABEL = r"""(?<![\p{L}_])(\p{L}[\p{L}_]{1,30}(?: \p{L}[\p{L}_]{1,30})?) ?[:=#] ?["']?$"""
#: Words on one side of an identifier that a pattern has at most, and characters in which they are looked for.
CONTEXT_WORDS, CONTEXT_CHARS = 3, 100
#: A pattern without a label has a word that stands there with so many different identifiers for each time it occurs at all.
MIN_TELLING = 0.01


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """True where the digits of a card number pass the Luhn checksum."""
    backwards = F.split(F.reverse(_digits(value)), "")
    terms = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d.cast("int") + 1)))
    return F.aggregate(terms, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (part(p).try_cast("int") <= 255))
    if kind == "card":
        return F.when(count.between(14, 19), _luhn(value)).otherwise(False)
    return count.between(10, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Leftmost matches that don't overlap, as structs (value, end): the text between matches gives their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(found, between, lambda value, gap: F.struct(value.alias("value"), (F.length(gap) + F.length(value)).alias("step")))
    steps = F.filter(steps, lambda x: x.value.isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<value:string,end:int>>").alias("all"))
    placed = F.aggregate(steps, start, lambda done, x: F.struct(
        (done["at"] + x.step).alias("at"),
        F.concat(done["all"], F.array(F.struct(x.value.alias("value"), (done["at"] + x.step).alias("end")))).alias("all")), lambda done: done["all"])
    return F.when(F.regexp_like(text, F.lit(hint)), placed).otherwise(F.array().cast("array<struct<value:string,end:int>>"))


def format_spans(text: Column) -> Column:
    """Array of (start, rank, end) of all fixed formats in a text, in order; rank is the kind's place in KINDS."""
    def of_kind(rank: int, kind: str) -> Column:
        found = F.filter(_matches(text, FORMATS[kind], _HINTS[kind]), lambda x: _valid(kind, x.value))
        return F.transform(found, lambda x: F.struct((x.end - F.length(x.value)).alias("start"), F.lit(rank).alias("rank"), x.end.alias("end")))

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS[:4])]))


def identifiers(text: Column) -> Column:
    """Array of (value, start, end, label, before, after) of all that can be an identifier in a text.

    Values, labels and the words before and after are hashes; what has no label has null there.
    """
    words = lambda part: F.transform(F.regexp_extract_all(part, F.lit(r"[\p{L}_']+"), F.lit(0)), lambda word: F.xxhash64(word))
    gaps = F.transform(F.split(text, IDENTIFIER, -1), lambda gap: F.struct(
        F.lower(F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS)).alias("end"), F.lower(F.substring(gap, 1, CONTEXT_CHARS)).alias("start")))
    sides = F.transform(gaps, lambda gap: F.struct(F.regexp_extract(gap["end"], LABEL, 1).alias("label"), F.reverse(F.slice(
        F.reverse(words(gap["end"])), 1, CONTEXT_WORDS)).alias("before"), F.slice(words(gap["start"]), 1, CONTEXT_WORDS).alias("after")))
    around = F.zip_with(sides, F.slice(sides, 2, 1 << 30), lambda one, two: F.struct(
        F.when(one.label != "", F.xxhash64(one.label)).alias("label"), one.before.alias("before"), two.after.alias("after")))
    placed = F.zip_with(_matches(text, IDENTIFIER, "[0-9@]"), around, lambda x, at: F.struct(
        F.xxhash64(F.lower(x.value)).alias("value"), (x.end - F.length(x.value)).alias("start"), x.end.alias("end"), at.label.alias("label"),
        at.before.alias("before"), at.after.alias("after")))
    return F.filter(placed, lambda x: x.end.isNotNull())


def patterns(label: Column, before: Column, after: Column) -> Column:
    """Array of (pattern, words) that an identifier stands in; a label's pattern has no words."""
    made = [F.when(label.isNotNull(), F.struct(F.xxhash64(F.lit("label"), label).alias("pattern"), F.array().cast("array<bigint>").alias("words")))]
    for k in range(1, CONTEXT_WORDS + 1):
        one, two = F.slice(before, -k, k), F.slice(after, 1, k)
        for side, enough, words in (("before", F.size(before) >= k, one), ("after", F.size(after) >= k, two),
                                    ("both", (F.size(before) >= k) & (F.size(after) >= k), F.concat(one, two))):
            made.append(F.when(enough, F.struct(F.xxhash64(F.lit(side), words).alias("pattern"), words.alias("words"))))
    return F.array_compact(F.array(*made))


def telling_patterns(announced: DataFrame, texts: DataFrame, min_known: int = 3) -> DataFrame:
    """Patterns (pattern) of rows (pattern, words, value) with enough values, measured by how often their words occur in `texts`."""
    often = announced.groupBy("pattern").agg(F.countDistinct("value").alias("values"), F.first("words").alias("words")).where(F.col("values") >= min_known)
    often = often.transform(saved)
    counts = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}_']+")).alias("word")).groupBy(F.xxhash64("word").alias("word")).count()
    telling = often.select("pattern", "values", F.explode("words").alias("word")).join(counts, "word").where(F.col("values") >= MIN_TELLING * F.col("count"))
    return often.where(F.size("words") == 0).select("pattern").union(telling.select("pattern").distinct())


def trusted_patterns(announced: DataFrame, rounds: int = 3, min_known: int = 3, min_share: float = 0.8) -> DataFrame:
    """Patterns that surround personal data, from rows (pattern, value, known).

    A pattern's score is the mean belief in its distinct values: 1 for known ones, else the best score of a trusted
    pattern that surrounds the value, else 0. A pattern is trusted if its score is at least `min_share` and the beliefs
    add up to `min_known`. Returns (pattern, score).
    """
    edges = announced.groupBy("pattern", "value").agg(F.max(F.col("known").cast("double")).alias("seed"))
    edges = edges.transform(saved)
    believed = edges.withColumn("belief", F.col("seed"))
    for step in range(rounds):
        trusted = (believed.groupBy("pattern").agg(F.avg("belief").alias("score"), F.sum("belief").alias("support"))
                   .where((F.col("score") >= min_share) & (F.col("support") >= min_known)).select("pattern", "score"))
        if step < rounds - 1:
            values = edges.join(trusted, "pattern").groupBy("value").agg(F.max("score").alias("found"))
            believed = edges.join(values, "value", "left").withColumn("belief", F.greatest("seed", F.coalesce("found", F.lit(0.0))))
    return trusted


def find_personal_data(texts: DataFrame) -> DataFrame:
    """For every row of `texts` (column `text`, and any others that identify it): `spans`, in order.

    A span is (start, rank, end): code points from `start` to before `end`, of the kind KINDS[rank]. A null text counts
    as empty. Rows are kept as they are, repeated ones too; the columns besides `text` are returned with the spans.
    """
    text = F.coalesce("text", F.lit(""))
    others = [F.col(f"`{c}`") for c in texts.columns if c != "text"]
    found = texts.select(F.struct(*others).alias("of"), format_spans(text).alias("base"), identifiers(text).alias("identifiers"),
                         F.monotonically_increasing_id().alias("row")).transform(saved)
    placed = found.where(F.size("identifiers") > 0).select("row", "base", F.explode("identifiers").alias("x")).select(
        "row", "x.*", F.exists("base", lambda b: (b.start < F.col("x.end")) & (b.end > F.col("x.start"))).alias("known"))
    announced = placed.select("row", "start", "end", "value", "known", F.explode(patterns(F.col("label"), F.col("before"), F.col("after"))).alias("of")).select("*", "of.*")
    announced = announced.join(telling_patterns(announced, texts), "pattern").select("row", "start", "end", "value", "known", "pattern").transform(saved)
    more = (announced.where(~F.col("known")).join(trusted_patterns(announced), "pattern")
            .groupBy("row").agg(F.collect_set(F.struct("start", F.lit(4).alias("rank"), "end")).alias("more")))
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast("array<struct<start:int,rank:int,end:int>>"))))
    return found.join(more, "row", "left").select("of.*", "base", spans.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text, `kind:start:end` joined by commas."""
    kind = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["rank"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kind(x), x["start"], x["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts and covers both."""
    kind = lambda x: F.element_at(F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS]), x["rank"] + 1)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda acc, x: F.when(x["start"] < acc["at"], F.struct(acc["done"].alias("done"), F.greatest(acc["at"], x["end"]).alias("at"))).otherwise(
        F.struct(F.concat(acc["done"], F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), kind(x)).alias("done"), x["end"].alias("at")))
    return F.aggregate(spans, start, step, lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    ranks = F.transform("base", lambda x: x["rank"])
    counts = [(F.size("base") - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
