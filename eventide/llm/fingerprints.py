"""Document fingerprints: a digest of quartile buckets over hashed byte triplets.

Every window of five bytes adds six triplets to 128 buckets. The digest records, for each
bucket, in which quartile of all buckets its count lies, and the text's length on a
logarithmic scale. Texts that share most of their bytes get digests that differ little, so
near copies can be found by comparing digests alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import text

BUCKETS = 128
WINDOW = 5
#: Places in a window, counted back from its newest byte, that make up each triplet.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 2, 4), (0, 1, 4), (0, 3, 4))
#: Difference at which two texts count as unlike; larger differences are not told apart.
FAR = 128
LENGTH_STEP = 1.2
_SCATTER = np.random.default_rng(5).permutation(256).astype(np.uint8)


def bucket_counts(texts: text.Texts) -> np.ndarray:
    """Triplets per document and bucket; texts under five bytes have none."""
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    data = texts.data
    if len(data) < WINDOW:
        return counts.reshape(-1, BUCKETS)
    starts = np.arange(len(data) - WINDOW + 1)
    doc = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    whole = doc[starts] == doc[starts + WINDOW - 1]
    row = doc[starts][whole] * BUCKETS
    back = lambda k: data[WINDOW - 1 - k : len(data) - k]
    for salt, (a, b, c) in enumerate(TRIPLETS):
        hashed = _SCATTER[_SCATTER[_SCATTER[back(a) ^ np.uint8(37 * salt + 1)] ^ back(b)] ^ back(c)]
        counts += np.bincount(row + (hashed[whole] & (BUCKETS - 1)), minlength=len(counts))
    return counts.reshape(-1, BUCKETS)


def digests(texts: text.Texts) -> np.ndarray:
    """One row per text: a length byte, then two bits per bucket."""
    counts = bucket_counts(texts)
    ordered = np.sort(counts, 1)
    cuts = ordered[:, BUCKETS // 4 - 1 :: BUCKETS // 4][:, :3]
    quartile = (counts[:, :, None] > cuts[:, None, :]).sum(2).astype(np.uint8)
    packed = quartile[:, 0::4] | quartile[:, 1::4] << 2 | quartile[:, 2::4] << 4 | quartile[:, 3::4] << 6
    length = np.log1p(np.diff(texts.offsets)) / np.log(LENGTH_STEP)
    return np.concatenate([np.minimum(np.round(length), 255).astype(np.uint8)[:, None], packed], 1)


def difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Difference of digests row by row, from 0 to FAR.

    Each bucket adds its quartile distance, and the farthest (3) counts double. Each
    length step beyond the first adds 2.
    """
    total = 2 * np.maximum(np.abs(a[:, 0].astype(np.int64) - b[:, 0]) - 1, 0)
    for shift in (0, 2, 4, 6):
        gap = np.abs((a[:, 1:] >> shift & 3).astype(np.int64) - (b[:, 1:] >> shift & 3))
        total += np.where(gap == 3, 6, gap).sum(1)
    return np.minimum(total, FAR)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, falling to 0 at a difference of FAR."""
    return 1 - difference(a, b) / FAR


def with_successors(docs: DataFrame, parts: int) -> DataFrame:
    """Documents in ``parts`` sorted partitions, so that each row's successor follows it.

    The order is by descending id, then text, with null ids last. Each partition holds one
    range of ids; behind it stands a copy (``extra``) of the row that begins the next
    range, and behind the last range a copy of the very first row. The driver sees only
    one boundary id per partition.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    ids = docs.select(key.alias("key"))
    shares = [i / parts for i in range(1, parts)]
    inner = ids.agg(F.percentile_approx("key", shares, 10_000)).first()[0] if shares else None
    bounds = np.unique(np.array(inner or [], np.int64))

    @F.arrow_udf("int")
    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array((len(bounds) - np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False))).astype(np.int32))

    tops = ids.groupBy(part_of("key").alias("part")).agg(F.max("key").alias("top")).orderBy("part").collect()
    heads = np.array([r["top"] for r in tops][::-1], np.int64)  # ascending
    homes = np.array([r["part"] for r in tops][::-1], np.int32)

    @F.arrow_udf("array<int>")
    def places(keys: pa.Array) -> pa.Array:
        values = keys.to_numpy(zero_copy_only=False)
        own = len(bounds) - np.searchsorted(bounds, values)
        at = np.searchsorted(heads, values)
        leads = heads[np.minimum(at, len(heads) - 1)] == values
        before = np.roll(homes, -1)[np.minimum(at, len(heads) - 1)]
        counts = 1 + leads
        ends = np.cumsum(counts)
        flat = np.zeros(ends[-1] if len(ends) else 0, np.int32)
        flat[ends - counts] = own
        flat[ends[leads] - 1] = before[leads]
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(flat))

    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), places(key).alias("places"))
        .select("doc_id", "text", F.posexplode("places").alias("extra", "part"))
        .repartition(parts, "part")
        .sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), F.desc("text"))
    )


def fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text, of its edited form, and how like they are."""
    ids, extras, texts = [], [], []
    for batch in batches:
        for part in text.slices(batch["text"]):
            at = part.offset - batch["text"].offset
            ids += batch["doc_id"].slice(at, len(part)).to_pylist()
            extras += batch["extra"].slice(at, len(part)).to_pylist()
            texts += part.to_pylist()
            if len(texts) > 1:
                yield compared(ids[:-1], extras[:-1], texts)
            ids, extras, texts = ids[-1:], extras[-1:], texts[-1:]


def compared(ids: list, extras: list, texts: list[str]) -> pa.RecordBatch:
    """Rows for all texts but the last, each with the text behind it."""
    own = [i for i, extra in enumerate(extras) if not extra]
    edited = []
    for i in own:
        size = len(texts[i])
        kept = size - size // 3
        edited.append(texts[i][:kept] + texts[i + 1][: size - kept])
    first = digests(text.load(pa.array(texts, pa.string())))
    second = digests(text.load(pa.array(edited, pa.string())))
    mine, after = first[own], first[[i + 1 for i in own]]
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([ids[i] for i in own], pa.int64()),
            "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([d.tobytes().hex() for d in mine], pa.string()),
            "edited_fingerprint": pa.array([d.tobytes().hex() for d in second], pa.string()),
            "near_edited": pa.array(likeness(mine, second)),
            "near_next": pa.array(likeness(mine, after)),
        }
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and the next document.

    The edited copy has its last third replaced by the start of the next document. Null
    texts count as empty.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet")
    rows = with_successors(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.mapInArrow(
        fingerprint_rows,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
