"""Word jobs over free-text lines (``text_lines``): tokens, running counts, windowed
counts, count windows, side outputs and an asynchronous lookup."""

from __future__ import annotations

import queue
import threading
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import space_pieces, word_tokens
from eventide.operators.windows import MICROS, floor_time
from eventide.plans.inputs import load

SECOND = MICROS


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "text_lines")


def tokens_of(lines: DataFrame) -> DataFrame:
    """One row per word token: line_id, position, token (plus received_at)."""
    return lines.where(F.col("line").isNotNull()).select(
        "line_id", "received_at", F.posexplode(word_tokens(F.col("line"))).alias("position", "token")
    )


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Lower-case word tokens of each line with their positions."""
    return tokens_of(_lines(spark, base)).select("line_id", F.col("position").cast("int"), "token")


LINE_TOKENS_SQL = """
WITH t AS (
  SELECT line_id, unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS token,
         generate_subscripts(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), 1) AS i
  FROM text_lines WHERE line IS NOT NULL)
SELECT line_id, CAST(row_number() OVER (PARTITION BY line_id ORDER BY i) - 1 AS INTEGER) AS position, token
FROM t WHERE token <> ''
"""


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count of each word over all lines (the final state of the running count)."""
    return tokens_of(_lines(spark, base)).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


WORD_COUNTS_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS token
           FROM text_lines WHERE line IS NOT NULL)
SELECT token AS word, count(*) AS count FROM t WHERE token <> '' GROUP BY 1
"""


def word_totals_having(spark: SparkSession, base: str) -> DataFrame:
    """Words whose total frequency is exactly two (grouped sum, then a filter on it)."""
    t = tokens_of(_lines(spark, base)).select(F.col("token").alias("word"), F.lit(1).alias("frequency"))
    return t.groupBy("word").agg(F.sum("frequency").cast("long").alias("frequency")).where(F.col("frequency") == 2)


WORD_TOTALS_HAVING_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS token
           FROM text_lines WHERE line IS NOT NULL)
SELECT token AS word, count(*) AS frequency FROM t WHERE token <> '' GROUP BY 1 HAVING count(*) = 2
"""


def expand_occurrences(totals: DataFrame, slide: int, block: int = 100_000) -> DataFrame:
    """(word, occurrence) for every ``slide``-th of each word's ``c`` occurrences.

    Expands to blocks first and then within each, so no array grows with the count.
    """
    step, wide = F.lit(slide).cast("long"), F.lit(slide * block).cast("long")
    blocks = totals.select("word", "c", F.explode(F.sequence(step, F.col("c"), wide)).alias("first"))
    last = F.least(F.col("c"), F.col("first") + wide - step)
    return blocks.select("word", F.explode(F.sequence("first", last, step)).alias("occurrence"))


def count_window_sums(tokens: DataFrame, size: int = 10, slide: int = 5) -> DataFrame:
    """Count windows per word: at every ``slide``-th occurrence, the number of the word's
    occurrences among its last ``size``.

    That number is ``min(n, size)`` at occurrence ``n``, so only each word's total is
    needed; no per-word ordering or buffering is required, and a very frequent word
    costs one aggregate row.
    """
    totals = tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("c"))
    return expand_occurrences(totals.where(F.col("c") >= slide), slide).withColumn("total", F.least(F.col("occurrence"), F.lit(size).cast("long")))


def count_window_word_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per word, on every fifth occurrence, the count over its last ten occurrences."""
    return count_window_sums(tokens_of(_lines(spark, base)))


COUNT_WINDOW_WORD_SUMS_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS token
           FROM text_lines WHERE line IS NOT NULL),
c AS (SELECT token AS word, count(*) AS c FROM t WHERE token <> '' GROUP BY 1)
SELECT word, n AS occurrence, least(n, 10) AS total FROM c, range(5, c + 1, 5) r(n)
"""


def split_long_tokens(tokens: DataFrame, max_len: int = 5) -> tuple[DataFrame, DataFrame]:
    """Main and side outputs: tokens of at most ``max_len`` characters, and the rest."""
    long = F.length("token") > max_len
    return tokens.where(~long), tokens.where(long).select("line_id", F.col("position").cast("int"), "token")


def long_token_side_output(spark: SparkSession, base: str, side_output_path: str | None = None) -> DataFrame:
    """Short words counted per 5 s window of arrival; longer words go to a side output,
    written to ``side_output_path`` when one is given."""
    main, rejected = split_long_tokens(tokens_of(_lines(spark, base)))
    if side_output_path:
        rejected.write.mode("overwrite").parquet(side_output_path)
    return main.groupBy(floor_time("received_at", 5 * SECOND).alias("window_start"), F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count")
    )


LONG_TOKEN_SIDE_OUTPUT_SQL = """
WITH t AS (SELECT received_at, unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS token
           FROM text_lines WHERE line IS NOT NULL)
SELECT to_timestamp(floor(epoch_ms(received_at) / 5000) * 5) AS window_start, token AS word, count(*) AS count
FROM t WHERE token <> '' AND length(token) <= 5 GROUP BY 1, 2
"""


def sliding_piece_counts(lines: DataFrame, size_micros: int = 2 * SECOND, slide_micros: int = SECOND) -> DataFrame:
    """Counts of white-space pieces per window sliding over arrival time."""
    pieces = lines.where(F.col("line").isNotNull()).select(
        "received_at", F.explode(space_pieces(F.col("line"))).alias("word")
    )
    n = -(-size_micros // slide_micros)
    last = F.floor(F.unix_micros("received_at") / F.lit(slide_micros)).cast("long")
    per_slide = pieces.groupBy(last.alias("s"), "word").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_slide.select("word", "c", "s", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"))
        .withColumn("w", F.col("s") - F.col("k"))
        .groupBy("w", "word")
        .agg(F.sum("c").cast("long").alias("count"))
        .select(
            F.timestamp_micros(F.col("w") * F.lit(slide_micros)).alias("window_start"),
            F.timestamp_micros(F.col("w") * F.lit(slide_micros) + F.lit(size_micros)).alias("window_end"),
            "word",
            "count",
        )
    )


def checkpointed_window_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Per-word counts in 2 s windows sliding by 1 s over arrival time (the final result
    of the checkpointed streaming job in :mod:`eventide.streaming.jobs`)."""
    return sliding_piece_counts(_lines(spark, base))


CHECKPOINTED_WINDOW_WORD_COUNT_SQL = """
WITH l AS (SELECT received_at, regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') AS t
           FROM text_lines WHERE line IS NOT NULL),
p AS (SELECT CAST(floor(epoch_ms(received_at) / 1000) AS BIGINT) AS s,
             unnest(regexp_split_to_array(t, '[ \\t\\n\\x0B\\f\\r]')) AS word
      FROM l WHERE t <> '')
SELECT to_timestamp(s - k) AS window_start, to_timestamp(s - k + 2) AS window_end, word, count(*) AS count
FROM p, range(0, 2) r(k) GROUP BY 1, 2, 3
"""


def enrich_async(
    df: DataFrame,
    lookup: Callable[[object], object],
    key: str,
    out: str,
    out_type: str = "string",
    capacity: int = 20,
    timeout_seconds: float = 10.0,
    ordered: bool = True,
) -> DataFrame:
    """Calls an external lookup for each row with ``capacity`` calls in flight per task
    and a per-call timeout; a call that times out or fails gives null.

    ``ordered=True`` keeps the input order within each partition; otherwise results are
    emitted as they complete.
    """
    schema = f"{', '.join(f'`{c}` {t}' for c, t in df.dtypes)}, `{out}` {out_type}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = list(answers_in_time(lookup, pdf[key].tolist(), capacity, timeout_seconds))
            if ordered:
                answers.sort(key=lambda a: a[0])
            res = pdf.iloc[[i for i, _ in answers]].reset_index(drop=True)
            res[out] = pd.Series([answer for _, answer in answers], dtype=object)
            yield res

    return df.mapInPandas(run, schema)


def answers_in_time(
    lookup: Callable[[object], object], values: list, capacity: int, timeout_seconds: float
) -> Iterator[tuple[int, object]]:
    """(position, answer) of each value as calls end; None when a call fails or is too slow.

    Every call has a daemon thread of its own, so one that hangs holds up neither the
    others nor the end of the task; its answer is ignored if it comes after all.
    """
    ended: queue.SimpleQueue = queue.SimpleQueue()

    def call(i: int, value: object) -> None:
        try:
            answer = lookup(value)
        except Exception:
            answer = None
        ended.put((i, answer))

    deadlines: dict[int, float] = {}  # of the calls in flight, oldest first
    started = 0
    while started < len(values) or deadlines:
        while started < len(values) and len(deadlines) < capacity:
            deadlines[started] = time.monotonic() + timeout_seconds
            threading.Thread(target=call, args=(started, values[started]), daemon=True).start()
            started += 1
        oldest = next(iter(deadlines))
        try:
            i, answer = ended.get(timeout=max(0.0, deadlines[oldest] - time.monotonic()))
        except queue.Empty:
            i, answer = oldest, None
        if deadlines.pop(i, None) is not None:
            yield i, answer


def line_size_class(line: object) -> str:
    """Lookup used by the enrichment job: classifies a line by its word count, as a
    remote text service would (short, medium, long or empty)."""
    if line is None:
        return "empty"
    n = len(str(line).split())
    if n == 0:
        return "empty"
    return "short" if n < 10 else "medium" if n < 100 else "long"


def external_lookup_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Each line enriched through the asynchronous lookup, then counted per result."""
    enriched = enrich_async(_lines(spark, base), line_size_class, "line", "size_class")
    return enriched.groupBy("size_class").agg(F.count(F.lit(1)).alias("lines"))
