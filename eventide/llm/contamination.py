"""Benchmark passages inside documents, found by winnowed fingerprints.

A window is ten consecutive words of a benchmark item. Of the five-word hashes within each
ten-word window only the smallest is kept, on both sides, so equal windows always keep equal
hashes, and most hashes are dropped. Documents meet items on these hashes. Around every hit,
the windows that kept the hash are compared with the items' windows as text, which removes
hash collisions and settles exactly which words stand in a benchmark passage.

All of it is DataFrame functions. Only rows with shared hashes are shuffled; the texts follow where
those rows are too many to send to every task.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import stored

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 5


def plain_words(text: Column | str) -> Column:
    """The words of a text, A-Z in lower case, joined by single spaces; empty for null."""
    text = F.col(text) if isinstance(text, str) else text
    # ``lower`` also changes letters beyond A-Z, so it only serves texts without such letters.
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.coalesce(F.trim(F.regexp_replace(lowered, NO_WORD, " ")), F.lit(""))


def word_list(words: Column | str) -> Column:
    return F.when(F.col(words) != "", F.split(words, " ")).otherwise(F.array().cast("array<string>"))


def upto(n: Column) -> Column:
    """0, 1, ... n - 1 for a positive ``n``."""
    return F.sequence(F.lit(0), n - 1)


def gram_hashes(words: str, n: int) -> Column:
    """Hash of the ``n`` words from each position of an array that has at least as many."""
    return F.transform(upto(F.size(words) - (n - 1)), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))


def winnowed(texts: DataFrame, key: str) -> DataFrame:
    """(key, size, hash, first, stop): the smallest hash of each window of ``WINDOW`` words.

    ``texts`` has ``key``, an array ``words`` and its length ``n_words``. Consecutive windows with one smallest hash
    share a row: those that start at ``first`` up to before ``stop``.
    """
    kept = WINDOW - GRAM + 1
    hashes = texts.where(F.col("n_words") >= WINDOW).select(key, gram_hashes("words", GRAM).alias("grams"))
    least = F.transform(upto(F.size("grams") - (kept - 1)), lambda i: F.least(*[F.get("grams", i + k) for k in range(kept)]))
    minima = hashes.select(key, least.alias("minima"))
    changes = F.filter(upto(F.size("minima")), lambda i: (i == 0) | (F.get("minima", i) != F.get("minima", i - 1)))
    runs = minima.select(key, "minima", changes.alias("firsts"))
    rows = F.transform(
        "firsts",
        lambda first, i: F.struct(
            F.lit(WINDOW).alias("size"), F.get("minima", first).alias("hash"), first.alias("first"),
            F.coalesce(F.get("firsts", i + 1), F.size("minima")).alias("stop"),
        ),
    )
    return runs.select(key, F.inline(rows))


def every_gram(texts: DataFrame, key: str, size: int) -> DataFrame:
    """The same columns as ``winnowed`` with every run of ``size`` words, for items that short."""
    hashes = texts.where(F.col("n_words") >= size).select(key, F.posexplode(gram_hashes("words", size)).alias("first", "hash"))
    return hashes.select(key, F.lit(size).alias("size"), "hash", "first", (F.col("first") + 1).alias("stop"))


def window_texts(words: str, spans: str) -> Column:
    """(at, size, window) for every window that starts within one of the spans."""
    return F.flatten(
        F.transform(
            spans,
            lambda s: F.transform(
                F.sequence(s["first"], s["stop"] - 1),
                lambda at: F.struct(
                    at.alias("at"), s["size"].alias("size"), F.array_join(F.slice(words, at + 1, s["size"]), " ").alias("window")
                ),
            ),
        )
    )


def covered(spans: Column) -> Column:
    """Number of positions inside at least one of the (at, stop) spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))

    def add(total: Column, span: Column) -> Column:
        reach = F.greatest(total["reach"], span["stop"])
        return F.struct((total["n"] + reach - F.greatest(total["reach"], span["at"])).alias("n"), reach.alias("reach"))

    return F.aggregate(F.array_sort(spans), start, add, lambda total: total["n"])


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    do not matter. Returns one row per row of ``docs``: doc_id, n_words, n_hit and items, the
    sorted ids (as text) of the items with a window in the document. Items of fewer than ten
    words count as one window. Null and empty texts have no words and no hits. Repeated rows
    and repeated ids are judged each on its own; repeated items count once. Items without an
    id mark words, but are not listed. Texts of any length are read whole.
    """
    # Rows are numbered in a written table, so every later read sees the same numbers.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", plain_words("text").alias("plain"))
    numbered = stored(numbered.withColumn("n_words", F.size(word_list("plain")).cast("long")), "plain-words")
    texts = numbered.select("row", "n_words", word_list("plain").alias("words"))

    tests = items.select("item_id", plain_words("text").alias("plain")).distinct().where("plain != ''")
    tests = tests.select("item_id", word_list("plain").alias("words"))
    tests = stored(tests.withColumn("n_words", F.size("words")), "item-words")
    size = F.least("n_words", F.lit(WINDOW))
    whole = F.array(F.struct(size.alias("size"), F.lit(0).alias("first"), (F.col("n_words") - size + 1).alias("stop")))
    windows = tests.select("item_id", "words", whole.alias("spans"))
    windows = windows.select("item_id", F.inline(window_texts("words", "spans"))).select("window", "item_id").distinct()

    # Lengths of short items: nine values at most.
    short = tests.where(F.col("n_words") < WINDOW).select("n_words").distinct()
    prints, wanted = winnowed(texts, "row"), winnowed(tests, "item_id")
    for n in sorted(r.n_words for r in short.collect()):
        prints = prints.union(every_gram(texts, "row", n))
        wanted = wanted.union(every_gram(tests.where(F.col("n_words") == n), "item_id", n))
    hits = prints.join(wanted.select("size", "hash").distinct(), ["size", "hash"], "left_semi")
    # Written first, so that Spark knows how few they are and leaves the texts where they lie.
    hits = stored(hits.groupBy("row").agg(F.collect_list(F.struct("size", "first", "stop")).alias("spans")), "print-hits")

    near = texts.join(hits, "row").select("row", F.explode(window_texts("words", "spans")).alias("w")).select("row", "w.*")
    found = near.join(windows, "window").groupBy("row").agg(
        F.collect_set(F.struct("at", (F.col("at") + F.col("size")).cast("long").alias("stop"))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    found = stored(found.select("row", covered(F.col("spans")).alias("n_hit"), "items"), "passages")
    return numbered.drop("plain").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage, and a digest of the items found."""
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    found = contamination(read("documents"), read("benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
