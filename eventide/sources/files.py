"""File and literal sources, table declarations, and file sinks.

Readers never infer a schema: callers pass one, so a batch read and a stream read of the
same folder agree. Writers replace what is at the target, or append per partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per line (column ``value``) of the text files at ``path``."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Literal rows as a named, typed table."""
    return spark.createDataFrame(list(rows), schema)


def read_csv(
    spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False, stream: bool = False
) -> DataFrame:
    """Typed CSV scan, bounded or streaming, of the rows that fit the schema.

    ``parse_csv`` over ``read_text`` keeps the others too, with a reason.
    """
    reader = spark.readStream if stream else spark.read
    return reader.schema(schema).option("sep", sep).option("header", header).option("mode", "DROPMALFORMED").csv(path)


def declare_table(
    df: DataFrame, name: str, fields: dict[str, str] | None = None, time: str | None = None, delay: str | None = None
) -> DataFrame:
    """Maps fields (new name -> expression), sets the event-time column and its watermark
    delay, and registers the result as a temporary view for SQL."""
    d = df.select(*[F.expr(e).alias(n) for n, e in fields.items()]) if fields else df
    if time and delay is not None:
        d = d.withWatermark(time, delay)
    d.createOrReplaceTempView(name)
    return d


def with_reasons(parsed: DataFrame, text: str, reason: Column) -> DataFrame:
    """Fields of the struct ``fields``, then ``rejected_text`` and ``reject_reason`` (null for good records)."""
    judged = parsed.withColumn("reject_reason", reason)
    rejected = F.when(F.col("reject_reason").isNotNull(), F.col(text)).alias("rejected_text")
    return judged.select("fields.*", rejected, "reject_reason").drop("_corrupt")


def parse_json(raw: DataFrame, schema: str, col: str = "value", required: Sequence[str] = ()) -> DataFrame:
    """Every JSON record as a typed row; one that does not fit keeps its text and a reason.

    A record does not fit either if one of its ``required`` fields is null. Of a record with a
    value of another type, the fields that do fit are kept.
    """
    fields = F.from_json(col, f"{schema}, _corrupt STRING", {"columnNameOfCorruptRecord": "_corrupt"})
    reason = (
        F.when(F.col(col).isNull(), "null record")
        .when(F.trim(col) == "", "empty record")
        .when(F.try_parse_json(col).isNull(), "not JSON")
        .when(F.col("fields").isNull() | F.col("fields._corrupt").isNotNull(), "a value of another type")
    )
    for name in required:
        reason = reason.when(F.col(f"fields.{name}").isNull(), f"missing {name}")
    return with_reasons(raw.select(col, fields.alias("fields")), col, reason)


def parse_csv(lines: DataFrame, schema: str, col: str = "value", sep: str = ",") -> DataFrame:
    """Every separated line as a typed row; one that does not fit keeps its text and a reason."""
    options = {"columnNameOfCorruptRecord": "_corrupt", "sep": sep}
    names = lines.sparkSession.createDataFrame([], schema).columns
    as_text = ", ".join(f"`{name}` STRING" for name in names)
    parsed = lines.select(
        col,
        F.from_csv(col, f"{schema}, _corrupt STRING", options).alias("fields"),
        F.from_csv(col, f"{as_text}, _corrupt STRING", options).alias("texts"),
    )
    reason = (
        F.when(F.col(col).isNull(), "null record")
        .when(F.trim(col) == "", "empty record")
        .when(F.col("texts._corrupt").isNotNull(), "another number of fields")
        .when(F.col("fields._corrupt").isNotNull(), "a value of another type")
    )
    return with_reasons(parsed, col, reason)


def ingest_json(raw: DataFrame, schema: str, col: str = "value") -> DataFrame:
    """The JSON records that fit the schema, as typed rows; ``parse_json`` keeps the others too."""
    return parse_json(raw, schema, col).where(F.col("reject_reason").isNull()).drop("rejected_text", "reject_reason")


def export_json(df: DataFrame, col: str = "value") -> DataFrame:
    """Each row as one JSON message (nulls kept as JSON null)."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(col))


def cells_to_rows(cells: DataFrame, columns: dict[str, str], key: str = "row_key") -> DataFrame:
    """Wide-column cells ``(row_key, qualifier, value)`` to typed rows: one column per
    qualifier in ``columns`` (qualifier -> type). A row missing any cell is skipped; a
    cell whose value does not cast becomes 0 for numbers."""
    wide = cells.groupBy(key).pivot("qualifier", list(columns)).agg(F.first("value"))
    out = []
    for q, t in columns.items():
        c = F.col(q)
        typed = c.try_cast(t)
        if t.lower() in ("double", "float", "int", "bigint", "long"):
            typed = F.when(c.isNotNull(), F.coalesce(typed, F.lit(0).cast(t)))
        out.append(typed.alias(q))
    return wide.select(key, *out).dropna(subset=list(columns))


def write_text(df: DataFrame, path: str | None, sink: str = "text") -> None:
    """Lines (a single string column) to text files at ``path``, to the console, or to
    nowhere (``sink='noop'``)."""
    if sink == "text":
        df.write.mode("overwrite").text(path)
    elif sink == "console":
        df.show(truncate=False)
    else:
        df.write.format("noop").mode("overwrite").save()


def write_csv(df: DataFrame, path: str, sep: str = "|") -> None:
    """Rows to a separated-values file set, replacing what is there."""
    df.write.mode("overwrite").option("sep", sep).csv(path)


def write_bucketed(df: DataFrame, path: str, by: str) -> None:
    """One folder per value of ``by`` (batch form; the streaming form writes the same
    layout from a file sink, committing files on each checkpoint)."""
    df.write.mode("overwrite").partitionBy(by).parquet(path)
