"""Exact top documents for each query by a search over two trees at once.

Queries and documents both stand in trees. A query node knows the terms of all queries
below it, a document node the largest contribution that any document below it makes for each
term. The sum over the query node's terms bounds every score between the two nodes. Where it
stays below the weakest kept score of all the node's queries, the whole pair is dropped;
otherwise the search goes down both trees, to single queries and single documents. Nothing
else is dropped, so the result is that of comparing everything.

Documents are reduced once to the counts of terms that some query has. Each task then builds
trees over blocks of them and sends only its best documents per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventide.llm import text
from eventide.llm.components import in_small_batches

BEST = 50
#: Query text that one pass over the documents serves; more queries take more passes.
PASS_BYTES = 8 << 20
#: Contributions (terms x documents) that a block of documents may take.
BLOCK_CELLS = 1 << 22
FAN = 8
#: Tasks whose best documents are ranked together before the last ranking.
MERGED_TASKS = 256

IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True

VECTOR = "doc_id long, n long, terms array<int>, counts array<long>"


def terms(texts: text.Texts) -> tuple[pa.Array, np.ndarray]:
    """All terms in order, A-Z in lower case, and the bounds of each text's terms."""
    inside = IN_TERM[texts.data]
    starts, ends = text.runs(inside, texts.offsets)
    letters = text.LOWER[texts.data[inside]]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    return found, np.searchsorted(starts, texts.offsets)


def counted(known: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reduce (doc_id, text) to the document's length in terms and its counts of known terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text.slices(batch["text"]):
                words, bounds = terms(text.load(part))
                which = pc.index_in(words, value_set=known)
                hit = which.is_valid().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(part)), np.diff(bounds))[hit]
                pairs, counts = np.unique(row * len(known) + which.drop_null().to_numpy(), return_counts=True)
                row, term = np.divmod(pairs, max(len(known), 1))
                cuts = pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(at, len(part)).cast(pa.int64()), pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(cuts, pa.array(term, pa.int32())), pa.ListArray.from_arrays(cuts, pa.array(counts)),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )
                at += len(part)

    return run


def query_tree(queries: list[np.ndarray], members: np.ndarray) -> tuple:
    """(members, terms, children): split by the term that comes closest to halving the queries."""
    held, counts = np.unique(np.concatenate([queries[q] for q in members]), return_counts=True)
    if len(members) == 1:
        return members, held, ()
    by = held[np.argmin(np.abs(2 * counts - len(members)))]
    has = np.array([by in queries[q] for q in members])
    if has.all() or not has.any():
        has = np.arange(len(members)) < len(members) // 2
    return members, held, (query_tree(queries, members[has]), query_tree(queries, members[~has]))


class Best:
    """The best documents of each query so far: highest score, then smallest id; no id comes last."""

    def __init__(self, queries: int, k: int):
        self.k, self.rows = k, [np.zeros((0, 3), np.int64)] * queries
        self.weakest = np.ones(queries, np.int64)

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate((self.rows[query], np.column_stack((-scores, ids))))
        rows = rows[np.lexsort(rows.T[::-1])][: self.k]
        self.rows[query] = rows
        if len(rows) == self.k:
            self.weakest[query] = -rows[-1, 0]


def search(tree: tuple, levels: list[np.ndarray], nodes: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Offer to ``best`` every document below ``nodes`` that may be among a query's best.

    ``levels`` hold contributions as terms x nodes, from the root's level to single documents.
    """
    members, held, children = tree
    bounds = weights[held] @ levels[0][np.ix_(held, nodes)]
    keep = bounds >= best.weakest[members].min()
    nodes, bounds = nodes[keep], bounds[keep]
    if not len(nodes):
        return
    if len(levels) > 1:
        below = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
        levels, nodes = levels[1:], below[below < levels[1].shape[1]]
    elif not children:
        best.offer(members[0], bounds, ids[nodes])
        return
    for child in children or (tree,):
        search(child, levels, nodes, weights, ids, best)


def ranked(
    queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best documents of one task for each query, as (query, doc_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = query_tree(queries, np.arange(len(queries)))
        best = Best(len(queries), k)
        size = max(BLOCK_CELLS // len(weights), FAN)
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                lengths = part["terms"].value_lengths().to_numpy(zero_copy_only=False)
                doc, term = np.repeat(np.arange(part.num_rows), lengths), part["terms"].flatten().to_numpy()
                tf, n = part["counts"].flatten().to_numpy(), part["n"].to_numpy()
                length = 50 + (50 * n * n_docs) // n_terms
                share = (1_000_000_000 * tf) // (1000 * tf + 20 * length[doc])
                # Documents with like totals stand together, so weak ones are dropped in batches.
                order = np.argsort(-np.bincount(doc, share * weights[term], part.num_rows), kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                cells = np.zeros((len(weights), part.num_rows), np.int64)
                cells[term, place[doc]] = share
                levels = [cells]
                while levels[0].shape[1] > FAN:
                    levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, levels[0].shape[1], FAN), axis=1))
                ids = part["doc_id"]
                ids = np.column_stack((ids.is_null().to_numpy(zero_copy_only=False), pc.fill_null(ids, 0).to_numpy()))
                search(tree, levels, np.arange(levels[0].shape[1]), weights, ids[order], best)
        rows = np.concatenate(best.rows)
        query = np.repeat(np.arange(len(queries), dtype=np.int64), [len(r) for r in best.rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(rows[:, 2], mask=rows[:, 1] > 0), pa.array(-rows[:, 0])], ["query", "doc_id", "score"]
        )

    return run


def query_terms(texts: pa.Array) -> tuple[list[np.ndarray], pa.Array]:
    """Each query's distinct terms as numbers, and the terms that these stand for."""
    words, bounds = terms(text.load(texts))
    known = words.unique()
    which = pc.index_in(words, value_set=known).to_numpy(zero_copy_only=False)
    return [np.unique(which[a:b]) for a, b in zip(bounds, bounds[1:])], known


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: item_id, rank, doc_id, score.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    do not matter. Scores are integers that rise with a term's count in the document and with
    its rarity, and fall with the document's length. Only scores above 0 count; equal scores
    rank by ``doc_id``, documents without an id last. Null and empty texts have no terms: such
    documents are never found, such items find nothing. Each repeated document row is ranked
    on its own; repeated items (id and text) are ranked once. Texts are read whole.

    Items are taken in passes of about 8 MB of their text, each one pass over the documents.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", "text").distinct().where(F.length("text") > 0)
    volume = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = volume // PASS_BYTES + 1
    found = None
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        part = _one_pass(docs, block, k)
        if part is not None:
            found = part if found is None else found.union(part)
    if found is None:
        kind = items.schema["item_id"].dataType
        found = spark.createDataFrame([], "rank int, doc_id long, score long").select(F.lit(None).cast(kind).alias("item_id"), "*")
    return found


def _one_pass(docs: DataFrame, items: pa.Table, k: int) -> DataFrame | None:
    spark = docs.sparkSession
    queries, known = query_terms(pa.concat_arrays(items["text"].chunks or [pa.array([], pa.string())]))
    asks = [i for i, q in enumerate(queries) if len(q)]
    if not asks:
        return None
    vectors = in_small_batches(docs.select("doc_id", "text").mapInArrow(counted(known), VECTOR).where("n > 0"), "term-counts")
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(known), np.int64)
    frequency[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)

    job = ranked([queries[i] for i in asks], weights, n_docs, n_terms or 1, k)
    best = vectors.where(F.size("terms") > 0).mapInArrow(job, "query long, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    merged = W.partitionBy("query", "tasks").orderBy(*order)
    best = best.withColumn("tasks", F.floor(F.spark_partition_id() / MERGED_TASKS))
    best = best.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(W.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    names = pa.table({"query": pa.array(range(len(asks)), pa.int64()), "item_id": items["item_id"].take(asks)})
    return best.join(F.broadcast(spark.createDataFrame(names)), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    return best_documents(read("documents"), read("benchmark"))


BENCHMARK_NEIGHBOURS_SQL = r"""
WITH doc_terms AS (
    SELECT row, doc_id, unnest(regexp_extract_all(text, '[0-9A-Za-z\x{80}-\x{10FFFF}]+')) AS term
    FROM (SELECT row_number() OVER () AS row, doc_id, text FROM documents)
), lowered AS (
    SELECT row, doc_id, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM doc_terms
), lengths AS (SELECT row, count(*) AS n FROM lowered GROUP BY row),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
tf AS (SELECT row, doc_id, term, count(*) AS tf FROM lowered GROUP BY ALL),
df AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, totals GROUP BY term, docs),
wanted AS (
    SELECT DISTINCT item_id, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM (SELECT item_id, unnest(regexp_extract_all(text, '[0-9A-Za-z\x{80}-\x{10FFFF}]+')) AS term FROM benchmark)
), scores AS (
    SELECT item_id, row, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN tf USING (term) JOIN df USING (term) JOIN lengths USING (row), totals
    GROUP BY item_id, row, doc_id
), ranked AS (
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
    FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 50
"""
