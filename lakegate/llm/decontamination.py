"""Passages of benchmark items in documents, found by winnowing.

A benchmark's window is 13 consecutive words of an item, or all words of a
shorter one. Of the 5-word phrases in each window, on both sides, the one with
the lowest hash is kept. Equal windows keep the same phrase at the same place, so
a join of the kept phrases misses none. Around each match the document's windows
are then compared with the benchmark's, word by word.

Everything here is a DataFrame expression. What is found depends on a text alone;
texts are told apart by a digest, so repeated rows and missing ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.session import stored

WINDOW = 13
PHRASE = 5
#: A document is contaminated if at least one word in so many is hit.
LEAST_SHARE = 20

#: The low bits of a kept phrase hold its place, the high ones its hash.
_PLACE_BITS = 28


def _as_written(text: Column) -> Column:
    """Runs of digits, letters A to Z and a to z and all characters beyond ASCII."""
    parts = F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.array_remove(F.coalesce(parts, F.array().cast("array<string>")), "")


def words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case and all other characters unchanged."""
    return _as_written(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _places(count: Column) -> Column:
    """1 to ``count``, or nothing."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _following(values: Column, at: Column, count: int, step: int = 1) -> list[Column]:
    """``count`` elements from the place ``at`` on, each ``step`` after the one before."""
    return [F.get(values, at + (k * step - 1)) for k in range(count)]


def _phrases(words: Column) -> Column:
    """Hash and place of each phrase, as one number."""
    return F.transform(
        _places(F.size(words) - (PHRASE - 1)),
        lambda at: F.shiftleft(F.xxhash64(*_following(words, at, PHRASE)), _PLACE_BITS) + at,
    )


def _lowest(values: Column, count: int, step: int) -> Column:
    """For each place with ``count`` values from there on, ``step`` apart, the lowest of these."""
    return F.transform(_places(F.size(values) - (count - 1) * step), lambda at: F.least(*_following(values, at, count, step)))


def _phrase_rows(texts: DataFrame, *keys: str) -> DataFrame:
    """``phrase``, with the place ``at`` where the windows that hold it begin, and the words ``around`` it that these have."""

    def row(kept: Column) -> Column:
        place = kept.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")
        at = F.greatest(place - (WINDOW - PHRASE), F.lit(1))
        around = F.slice(F.col("words"), at, place + WINDOW - at)
        return F.struct(F.shiftright(kept, _PLACE_BITS).alias("phrase"), at.alias("at"), around.alias("around"))

    # A window has nine phrases: three times three.
    hashed = texts.withColumn("phrases", _phrases(F.col("words")))
    threes = hashed.select(*keys, "words", _lowest(F.col("phrases"), 3, 1).alias("threes"))
    kept = threes.select(*keys, "words", F.array_distinct(_lowest(F.col("threes"), 3, 3)).alias("kept"))
    return kept.select(*keys, F.inline(F.transform("kept", row)))


def _joined_words(words: Column, at: Column, size: Column | int) -> Column:
    return F.array_join(F.slice(words, at, size), " ")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``window`` (its words), ``size`` and ``items``, the ids of the items that have it, as strings."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
    items = items.where(F.col("item").isNotNull() & (F.size("words") > 0))
    size = F.least(F.size("words"), F.lit(WINDOW))
    items = items.select("item", "words", size.alias("size"), F.explode(_places(F.size("words") - size + 1)).alias("at"))
    rows = items.select("item", "size", _joined_words(F.col("words"), F.col("at"), F.col("size")).alias("window"))
    return rows.groupBy("window", "size").agg(F.collect_set("item").alias("items"))


def _windows_in(words: Column, before: Column, size: Column | int) -> Column:
    """All windows of ``size`` in ``words``, as ``at`` and ``window``; ``before`` words come before these."""
    return F.inline(
        F.transform(
            _places(F.size(words) - size + 1),
            lambda k: F.struct((before + k).alias("at"), _joined_words(words, k, size).alias("window")),
        )
    )


def found_in_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The distinct texts with a benchmark's windows: ``text_key``, ``n_hit``, ``items`` and ``contaminated``."""
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    texts = docs.where("text IS NOT NULL").select(F.md5("text").alias("text_key"), words(F.col("text")).alias("words"))
    texts = texts.withColumn("total", F.size("words"))

    # Around each phrase that a text shares with the benchmark it may have windows.
    # A benchmark's phrases are few; Spark broadcasts them if their table is small.
    full = windows.where(F.col("size") == WINDOW).select(F.split("window", " ").alias("words"))
    marks = stored(_phrase_rows(full).select("phrase").distinct(), "benchmark-phrases")
    near = _phrase_rows(texts, "text_key", "total").join(marks, "phrase")
    asked = near.select("text_key", "total", _windows_in(F.col("around"), F.col("at") - 1, WINDOW))

    # Items shorter than a window are looked for whole, at each place; there are few lengths.
    for (size,) in windows.where(F.col("size") < WINDOW).select("size").distinct().collect():
        asked = asked.unionAll(texts.select("text_key", "total", _windows_in(F.col("words"), F.lit(0), size)))

    found = asked.join(windows, "window").groupBy("text_key", "total")
    found = found.agg(
        F.array_sort(F.collect_set(F.struct("at", "size"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )

    # Words in any of the windows; ``end`` is the last word counted so far.
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(so_far: Column, span: Column) -> Column:
        end = F.greatest(so_far["end"], span["at"] + span["size"] - 1)
        new = F.least(span["size"], end - so_far["end"])
        return F.struct(end.alias("end"), (so_far["hit"] + new).alias("hit"))

    found = found.withColumn("n_hit", F.aggregate("spans", start, add, lambda x: x["hit"]))
    contaminated = LEAST_SHARE * F.col("n_hit") >= F.col("total")
    return stored(found.select("text_key", "n_hit", "items", contaminated.alias("contaminated")), "benchmark-hits")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words of each text that lie in a benchmark's windows.

    Adds ``n_words``, ``n_hit``, ``items`` (ids of the items found, as ordered
    strings) and ``contaminated``; columns of these names are replaced. Null and
    empty texts have no words and are clean, and items without id or words have no
    windows. An empty benchmark leaves all documents clean.
    """
    docs = docs.drop("n_words", "n_hit", "items", "contaminated", "text_key")
    keyed = docs.withColumns({"text_key": F.md5("text"), "n_words": F.size(_as_written(F.col("text"))).cast("long")})
    judged = keyed.join(found_in_texts(docs, benchmark), "text_key", "left")
    return judged.select(
        *docs.columns,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, null texts included."""
    keys = stored(found_in_texts(docs, benchmark).where("contaminated").select(F.col("text_key").alias("_key")), "contaminated")
    return docs.join(keys, F.md5(docs["text"]) == keys["_key"], "left_anti")
