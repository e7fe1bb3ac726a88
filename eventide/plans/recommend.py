"""Recommender jobs over ``ratings`` and ``products``: catalogue ingest and search,
popularity statistics, item-based collaborative filtering and online re-ranking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.windows import MICROS
from eventide.plans.inputs import load
from eventide.session import scratch_path
from eventide.sources.sinks import publish, staged

MINUTE = 60 * MICROS
# Largest number of a user's items paired within one join task; bigger histories are
# split into chunks so one heavy user's pairs spread over several tasks.
PAIR_CHUNK_ITEMS = 1024
# Ratings whose users are scored together in one task; each such task reads all neighbour lists.
SCORED_RATINGS = 1 << 19
# Past ratings that are weighed in one go.
WEIGHED = 1 << 20


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "ratings")


def _products(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "products")


# ---------------------------------------------------------------------------
# Catalogue
# ---------------------------------------------------------------------------


def _split_list(col: str, sep: str) -> F.Column:
    c = F.col(col)
    return F.when(c.isNull(), F.lit(None)).when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, sep, -1))


def parse_catalog(products: DataFrame) -> DataFrame:
    """Typed catalogue: list columns for category ids, categories and tags."""
    parts = F.split(F.col("category_ids"), ",", -1)
    ids = (
        F.when(F.col("category_ids").isNull(), F.lit(None))
        .when(F.col("category_ids") == "", F.array().cast("array<bigint>"))
        .when(F.forall(parts, lambda p: p.rlike(r"^-?[0-9]+$")), F.transform(parts, lambda p: p.try_cast("bigint")))
    )
    ids = F.when(F.forall(ids, lambda x: x.isNotNull()), ids)
    return products.select(
        "product_id",
        "name",
        ids.cast("array<bigint>").alias("category_ids"),
        "external_id",
        "image_url",
        _split_list("categories", r"\|").alias("categories"),
        _split_list("tags", r"\|").alias("tags"),
    )


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Writes the typed catalogue, replacing the previous load."""
    catalog.write.mode("overwrite").parquet(path)


def product_catalog_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The raw catalogue as a typed table with list columns."""
    return parse_catalog(_products(spark, base))


PRODUCT_CATALOG_INGEST_SQL = """
SELECT product_id, name,
       CASE WHEN category_ids IS NULL THEN NULL WHEN category_ids = '' THEN []::BIGINT[]
            WHEN list_bool_and(list_transform(string_split(category_ids, ','), lambda x: regexp_full_match(x, '-?[0-9]+')))
            THEN list_transform(string_split(category_ids, ','), lambda x: CAST(x AS BIGINT)) END AS category_ids,
       external_id, image_url,
       CASE WHEN categories IS NULL THEN NULL WHEN categories = '' THEN []::VARCHAR[]
            ELSE string_split(categories, '|') END AS categories,
       CASE WHEN tags IS NULL THEN NULL WHEN tags = '' THEN []::VARCHAR[] ELSE string_split(tags, '|') END AS tags
FROM products
"""


def product_tags(spark: SparkSession, base: str) -> DataFrame:
    """Each product's tags as space-separated text (input of content-based matching)."""
    return _products(spark, base).select("product_id", F.translate("tags", "|", " ").alias("tag_text"))


PRODUCT_TAGS_SQL = """
SELECT product_id, replace(tags, '|', ' ') AS tag_text FROM products
"""


def search_products(products: DataFrame, text: str) -> DataFrame:
    """Products whose name contains ``text``, both lower-cased (case-insensitive match)."""
    return products.where(F.contains(F.lower(F.col("name")), F.lower(F.lit(text)))).select("product_id", "name")


def product_search(spark: SparkSession, base: str, text: str = "wireless") -> DataFrame:
    """Products whose name contains the search text, ignoring case."""
    return search_products(_products(spark, base), text)


PRODUCT_SEARCH_SQL = """
SELECT product_id, name FROM products WHERE contains(lower(name), 'wireless')
"""


def catalog_preview(spark: SparkSession, base: str) -> DataFrame:
    """Ten catalogue rows, unchanged, as a preview."""
    return _products(spark, base).limit(10)


# ---------------------------------------------------------------------------
# Popularity statistics
# ---------------------------------------------------------------------------


def top_k(counts: DataFrame, order: list, k: int, rank_from: int = 1) -> DataFrame:
    """The first ``k`` rows by ``order`` with a rank column; the sort keeps only ``k``
    rows per task before the final merge (``TakeOrderedAndProject``)."""
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) - 1 + rank_from).cast("int"))


def hot_product_counts(ratings: DataFrame, k: int = 100) -> DataFrame:
    counts = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("ratings"))
    return top_k(counts, [F.col("ratings").desc(), F.col("product_id").asc()], k).select("rank", "product_id", "ratings")


def hot_products(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """The 100 most-rated products (written to a statistics table at ``output_path``)."""
    return publish(hot_product_counts(_ratings(spark, base)), output_path)


HOT_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS ratings FROM ratings GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, product_id) AS INTEGER) AS rank, product_id, ratings
FROM c ORDER BY ratings DESC, product_id LIMIT 100
"""


def hot_products_with_details(spark: SparkSession, base: str) -> DataFrame:
    """The hot product list joined to catalogue details for display."""
    hot = hot_product_counts(_ratings(spark, base))
    return F.broadcast(hot).join(_products(spark, base), "product_id").select(
        "rank", "product_id", "ratings", "name", "image_url", "categories"
    )


HOT_PRODUCTS_WITH_DETAILS_SQL = """
WITH c AS (SELECT product_id, count(*) AS ratings FROM ratings GROUP BY 1),
h AS (SELECT CAST(row_number() OVER (ORDER BY ratings DESC, product_id) AS INTEGER) AS rank, product_id, ratings
      FROM c ORDER BY ratings DESC, product_id LIMIT 100)
SELECT h.rank, h.product_id, h.ratings, p.name, p.image_url, p.categories FROM h JOIN products p USING (product_id)
"""


def monthly_hot_products(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per UTC calendar month and product, month ascending, then most rated."""
    r = _ratings(spark, base)
    month = F.date_format(F.timestamp_seconds("rated_at"), "yyyyMM")
    return (
        r.groupBy(month.alias("month"), "product_id")
        .agg(F.count(F.lit(1)).alias("ratings"))
        .orderBy("month", F.col("ratings").desc(), "product_id")
    )


MONTHLY_HOT_PRODUCTS_SQL = """
SELECT strftime(to_timestamp(rated_at), '%Y%m') AS month, product_id, count(*) AS ratings
FROM ratings GROUP BY 1, 2
"""


def top_rated_products(spark: SparkSession, base: str) -> DataFrame:
    """The 100 products with the highest mean score (no minimum count)."""
    r = _ratings(spark, base).where(F.col("score").isNotNull())
    stats = r.groupBy("product_id").agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("ratings"))
    return top_k(stats, [F.col("avg_score").desc(), F.col("product_id").asc()], 100).select(
        "rank", "product_id", "avg_score", "ratings"
    )


TOP_RATED_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, avg(score) AS avg_score, count(score) AS ratings FROM ratings
           WHERE score IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, product_id) AS INTEGER) AS rank, product_id, avg_score, ratings
FROM c ORDER BY avg_score DESC, product_id LIMIT 100
"""


def trending(ratings: DataFrame, size_minutes: int = 60, slide_minutes: int = 1, n: int = 10) -> DataFrame:
    """Top ``n`` products by ratings per sliding window (ranks from 0).

    Ratings are first counted per (minute, product); only those counts are copied into
    the ``size / slide`` windows covering each minute, and each window keeps its top
    ``n`` through a limited window rank.
    """
    slide = slide_minutes * MINUTE
    ts = F.timestamp_seconds("rated_at")
    per = ratings.groupBy(
        F.floor(F.unix_micros(ts) / F.lit(slide)).cast("long").alias("s"), "product_id"
    ).agg(F.count(F.lit(1)).alias("c"))
    k = size_minutes // slide_minutes
    win = (
        per.select("product_id", "c", "s", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("k"))
        .groupBy((F.col("s") - F.col("k")).alias("w"), "product_id")
        .agg(F.sum("c").cast("long").alias("ratings"))
    )
    rank = F.row_number().over(Window.partitionBy("w").orderBy(F.col("ratings").desc(), "product_id")) - 1
    return win.withColumn("rank", rank.cast("int")).where(F.col("rank") < n).select(
        F.timestamp_micros(F.col("w") * F.lit(slide)).alias("window_start"),
        F.timestamp_micros(F.col("w") * F.lit(slide) + F.lit(size_minutes * MINUTE)).alias("window_end"),
        "rank",
        "product_id",
        "ratings",
    )


def trending_products(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 products per 60-minute window sliding by 1 minute."""
    return trending(_ratings(spark, base))


TRENDING_PRODUCTS_SQL = """
WITH m AS (SELECT CAST(floor(rated_at / 60) AS BIGINT) AS s, product_id FROM ratings),
w AS (SELECT s - k AS w, product_id, count(*) AS ratings FROM m, range(0, 60) t(k) GROUP BY 1, 2),
r AS (SELECT w, product_id, ratings,
             CAST(row_number() OVER (PARTITION BY w ORDER BY ratings DESC, product_id) - 1 AS INTEGER) AS rank FROM w)
SELECT to_timestamp(w * 60) AS window_start, to_timestamp(w * 60 + 3600) AS window_end, rank, product_id, ratings
FROM r WHERE rank < 10
"""


def rating_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Ratings made unique on (user, product, time), with the user-product counter."""
    r = _ratings(spark, base).select("user_id", "product_id", "rated_at").distinct()
    return r.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.timestamp_seconds(F.min("rated_at")).alias("first_rated_at"),
        F.timestamp_seconds(F.max("rated_at")).alias("last_rated_at"),
    )


RATING_INTERACTIONS_SQL = """
SELECT user_id, product_id, count(DISTINCT rated_at) AS ratings,
       to_timestamp(min(rated_at)) AS first_rated_at, to_timestamp(max(rated_at)) AS last_rated_at
FROM ratings GROUP BY 1, 2
"""


def user_rating_history(spark: SparkSession, base: str) -> DataFrame:
    """Each user's ratings as one list ordered by time, product, then score (null first)."""
    r = _ratings(spark, base)
    h = r.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rated_at", "product_id", "score"))).alias("h"))
    return h.select(
        "user_id",
        F.transform(
            "h", lambda e: F.struct(e["product_id"].alias("product_id"), e["score"].alias("score"), e["rated_at"].alias("rated_at"))
        ).alias("history"),
    )


USER_RATING_HISTORY_SQL = """
SELECT user_id, list({'product_id': product_id, 'score': score, 'rated_at': rated_at}
                     ORDER BY rated_at, product_id, score NULLS FIRST) AS history
FROM ratings GROUP BY user_id
"""


def rating_split(ratings: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Adds ``split``: 'test' for a stable ``test_fraction`` of rows, by a hash of the
    row's four values, so equal rows share a side and reruns agree."""
    h = F.pmod(F.xxhash64("user_id", "product_id", "score", "rated_at"), F.lit(1_000_000))
    return ratings.withColumn(
        "split", F.when(h < F.lit(int(test_fraction * 1_000_000)), F.lit("test")).otherwise(F.lit("train"))
    )


def rating_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Stable 80/20 train and test split of the ratings."""
    return rating_split(_ratings(spark, base))


def copy_table(df: DataFrame, target: str) -> DataFrame:
    """Writes ``df`` as Parquet (schema kept with the data) to ``target``, replacing what
    is there, and returns the table read back."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def ratings_binary_copy(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The ratings copied to a Parquet table at ``target`` (default: a new folder under
    the session's checkpoint root), read back."""
    return copy_table(_ratings(spark, base), target or scratch_path(spark, "ratings-copy"))


# ---------------------------------------------------------------------------
# Item-based collaborative filtering
# ---------------------------------------------------------------------------


def co_rated_pairs(pairs: DataFrame, chunk_items: int = PAIR_CHUNK_ITEMS) -> DataFrame:
    """Counts, for every ordered pair of different items, the users who rated both.

    Each user's items are cut into ``ceil(items / chunk_items)`` chunks by item hash and
    the self-join runs per (user, chunk, chunk), so a heavy user's pairs spread over
    many tasks; the per-pair counts are combined map-side before the shuffle. A pair is
    counted in one order and returned in both.
    """
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    p = pairs.join(per_user, "user_id").withColumn(
        "chunks", F.ceil(F.col("k") / F.lit(chunk_items)).cast("int")
    ).withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("chunks")).cast("int"))
    left = p.select(
        "user_id", F.col("product_id").alias("i"), F.col("own").alias("ca"),
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("cb"),
    )
    right = p.select(
        "user_id", F.col("product_id").alias("j"), F.col("own").alias("cb"),
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("ca"),
    )
    joined = left.join(right, ["user_id", "ca", "cb"]).where(F.col("i") < F.col("j"))
    counted = joined.groupBy("i", "j").agg(F.count(F.lit(1)).alias("co_users"))
    both = F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j")))
    return counted.select(F.explode(both).alias("pair"), "co_users").select("pair.i", "pair.j", "co_users")


def similarity_table(ratings: DataFrame) -> DataFrame:
    """Cosine similarity ``co(i, j) / sqrt(n(i) n(j))`` over distinct (user, item) pairs."""
    pairs = ratings.select("user_id", "product_id").distinct()
    n = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    co = co_rated_pairs(pairs)
    ni = n.select(F.col("product_id").alias("i"), F.col("n").alias("ni"))
    nj = n.select(F.col("product_id").alias("j"), F.col("n").alias("nj"))
    return co.join(ni, "i").join(nj, "j").select(
        F.col("i").alias("product_id"),
        F.col("j").alias("other_product_id"),
        "co_users",
        (F.col("co_users").cast("double") / F.sqrt(F.col("ni").cast("double") * F.col("nj").cast("double"))).alias(
            "similarity"
        ),
    )


def item_similarity(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """Cosine similarity between products from the users who rated both (written for
    the online recommender at ``output_path``)."""
    return publish(similarity_table(_ratings(spark, base)), output_path)


ITEM_SIMILARITY_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM ratings),
n AS (SELECT product_id, count(*) AS n FROM p GROUP BY 1),
co AS (SELECT a.product_id AS i, b.product_id AS j, count(*) AS co_users
       FROM p a JOIN p b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT co.i AS product_id, co.j AS other_product_id, co.co_users,
       co.co_users / sqrt(CAST(ni.n AS DOUBLE) * nj.n) AS similarity
FROM co JOIN n ni ON ni.product_id = co.i JOIN n nj ON nj.product_id = co.j
"""


def neighbor_lists(sim: DataFrame) -> DataFrame:
    """Each product's full neighbour list by falling similarity, then id."""
    g = sim.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("similarity")).alias("ns"), F.col("other_product_id").alias("o")))).alias(
            "l"
        )
    )
    return g.select(
        "product_id",
        F.col("l.o").alias("neighbor_ids"),
        F.transform("l", lambda e: -e["ns"]).alias("similarities"),
    )


def item_neighbors(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """Each product's neighbour list ordered by falling similarity (written as a lookup
    table keyed by product at ``output_path``)."""
    return publish(neighbor_lists(item_similarity(spark, base)), output_path)


ITEM_NEIGHBORS_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM ratings),
n AS (SELECT product_id, count(*) AS n FROM p GROUP BY 1),
co AS (SELECT a.product_id AS i, b.product_id AS j, count(*) AS co_users
       FROM p a JOIN p b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
s AS (SELECT co.i, co.j, co.co_users / sqrt(CAST(ni.n AS DOUBLE) * nj.n) AS sim
      FROM co JOIN n ni ON ni.product_id = co.i JOIN n nj ON nj.product_id = co.j)
SELECT i AS product_id, list(j ORDER BY sim DESC, j) AS neighbor_ids, list(sim ORDER BY sim DESC, j) AS similarities
FROM s GROUP BY i
"""


def candidate_lists(ratings: DataFrame, neighbors: DataFrame, n: int = 10) -> DataFrame:
    """Per different (user, product, time): its number of rows ``m``, and the ``n`` products
    most similar to the rated one that the user has not rated at or before that time.

    The first few neighbours are enough for most ratings. Those whose user knows too many of
    them look again, each time at four times as many, so little more is read than is needed.
    """
    events = staged(ratings.groupBy("user_id", "product_id", "rated_at").agg(F.count(F.lit(1)).alias("m")), "rating-events")
    pending, history, size, found = events, events.drop("m"), 2 * n, None
    so_far = Window.partitionBy("user_id").orderBy("rated_at")  # includes ratings of the same time
    while True:
        first = neighbors.select(
            "product_id",
            F.slice("neighbor_ids", 1, size).alias("ids"),
            F.slice("similarities", 1, size).alias("sims"),
            (F.size("neighbor_ids") <= size).alias("all"),
        )
        rows = pending.join(first, "product_id").unionByName(history, allowMissingColumns=True)
        rows = rows.withColumn("seen", F.collect_set("product_id").over(so_far)).where(F.col("ids").isNotNull())
        rows = rows.withColumn("new", F.slice(F.array_except("ids", "seen"), 1, n))
        looked = staged(rows.select(
            "user_id", "product_id", "rated_at", "m",
            (F.col("all") | (F.size("new") == n)).alias("done"),
            F.col("new").alias("candidate_ids"),
            F.transform("new", lambda c: F.element_at("sims", F.array_position("ids", c).cast("int"))).alias("similarities"),
        ), "candidates")
        done = looked.where("done").drop("done")
        found = done if found is None else found.unionByName(done)
        pending = looked.where(~F.col("done")).select(*events.columns)
        if pending.isEmpty():
            return found
        history = history.join(pending.select("user_id").distinct(), "user_id", "left_semi")
        size *= 4


def candidates_for(ratings: DataFrame, sim: DataFrame, n: int = 10) -> DataFrame:
    """For each rating, the ``n`` most similar products to the rated one that the user
    has not rated at or before that time. Repeated rating rows are computed once and
    repeated at the end."""
    lists = candidate_lists(ratings, staged(neighbor_lists(sim), "neighbors"), n)
    copies = lists.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("m").cast("int"))))
    top = copies.select(
        "user_id", "product_id", "rated_at", "similarities", F.posexplode("candidate_ids").alias("at", "candidate_id")
    )
    return top.select(
        "user_id", "product_id", "rated_at", (F.col("at") + 1).alias("rank"), "candidate_id",
        F.get("similarities", F.col("at")).alias("similarity"),
    )


def recommend_candidates(spark: SparkSession, base: str) -> DataFrame:
    """For each incoming rating, the 10 most similar products the user has not rated."""
    r = _ratings(spark, base)
    return candidates_for(r, similarity_table(r))


RECOMMEND_CANDIDATES_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM ratings),
n AS (SELECT product_id, count(*) AS n FROM p GROUP BY 1),
co AS (SELECT a.product_id AS i, b.product_id AS j, count(*) AS co_users
       FROM p a JOIN p b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
s AS (SELECT co.i, co.j, co.co_users / sqrt(CAST(ni.n AS DOUBLE) * nj.n) AS sim
      FROM co JOIN n ni ON ni.product_id = co.i JOIN n nj ON nj.product_id = co.j),
c AS (SELECT r.user_id, r.product_id, r.rated_at, s.j AS candidate_id, s.sim AS similarity,
             row_number() OVER (PARTITION BY r.user_id, r.product_id, r.rated_at ORDER BY s.sim DESC, s.j) AS rank
      FROM (SELECT DISTINCT user_id, product_id, rated_at FROM ratings) r JOIN s ON s.i = r.product_id
      WHERE NOT EXISTS (SELECT 1 FROM ratings h WHERE h.user_id = r.user_id AND h.product_id = s.j
                          AND h.rated_at <= r.rated_at))
SELECT r.user_id, r.product_id, r.rated_at, CAST(c.rank AS INTEGER) AS rank, c.candidate_id, c.similarity
FROM ratings r JOIN c ON c.user_id = r.user_id AND c.product_id = r.product_id AND c.rated_at = r.rated_at
WHERE c.rank <= 10
"""


class _Histories:
    """Past ratings of some users, and the candidates to be scored against them."""

    def __init__(self, past: pa.Table, asked: pa.Table):
        n = len(past)
        columns = [np.concatenate([past[c].to_numpy(), asked[c].to_numpy()]) for c in ("user_id", "rated_at")]
        user, time = (np.unique(c, return_inverse=True)[1] for c in columns)
        place = user * (time.max(initial=0) + 1) + time
        order = np.argsort(place[:n], kind="stable")
        self.score = past["score"].to_numpy()[order]
        self.products, product = np.unique(past["product_id"].to_numpy(), return_inverse=True)
        self.product = product[order]
        # The past of each rating is one range of rows.
        self.start = np.searchsorted(user[:n][order], user[n:], "left")
        self.end = np.searchsorted(place[:n][order], place[n:], "right")
        lists = asked["candidate_ids"].combine_chunks()
        self.sizes = lists.value_lengths().to_numpy()
        candidates = lists.flatten().to_numpy()
        self.by_candidate = np.argsort(candidates, kind="stable")
        self.candidates = candidates[self.by_candidate]
        self.owner = np.repeat(np.arange(len(asked)), self.sizes)
        self.sums = np.zeros(len(candidates))

    def weigh(self, candidate: int, others: np.ndarray, similarities: np.ndarray) -> None:
        """Adds up score times similarity over the past of each rating with this candidate."""
        low, high = np.searchsorted(self.candidates, [candidate, candidate + 1])
        rows = self.by_candidate[low:high]
        rows = rows[self.end[self.owner[rows]] > self.start[self.owner[rows]]]
        if len(rows) == 0:
            return
        weight = np.zeros(len(self.products))
        at = np.minimum(np.searchsorted(self.products, others), len(self.products) - 1)
        known = self.products[at] == others
        weight[at[known]] = similarities[known]
        start = self.start[self.owner[rows]]
        size = self.end[self.owner[rows]] - start
        part = np.cumsum(size) // WEIGHED
        for cut in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(part)) + 1):
            offset = np.cumsum(size[cut]) - size[cut]
            past = np.repeat(start[cut] - offset, size[cut]) + np.arange(size[cut].sum())
            self.sums[rows[cut]] = np.add.reduceat(self.score[past] * weight[self.product[past]], offset)

    def scores(self) -> pa.Array:
        """A list of scores for each rating, null without a past."""
        size = self.end - self.start
        liked = np.concatenate([[0], np.cumsum(~(self.score <= 3))])
        high = liked[self.end] - liked[self.start]
        balance = np.log1p(high) - np.log1p(size - high)
        values = self.sums / np.maximum(size, 1)[self.owner] + balance[self.owner]
        offsets = pa.array(np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(values), mask=pa.array(size == 0))


def _score_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores the candidates of some users; neighbour lists come last and are read one by one."""
    past, asked, held = [], [], None
    for batch in batches:
        lists = batch.filter(batch["neighbor_ids"].is_valid())
        if held is None:
            past.append(batch.filter(batch["score"].is_valid()).select(["user_id", "product_id", "rated_at", "score"]))
            asked.append(batch.filter(batch["m"].is_valid()).select(["user_id", "product_id", "rated_at", "m", "candidate_ids"]))
            if len(lists):
                asked = pa.Table.from_batches(asked)
                held = _Histories(pa.Table.from_batches(past), asked)
                past = None
        for product, others, sims in zip(lists["product_id"].to_pylist(), lists["neighbor_ids"], lists["similarities"]):
            held.weigh(product, others.values.to_numpy(), sims.values.to_numpy())
    if held is not None:
        yield from asked.append_column("scores", held.scores()).to_batches(max_chunksize=10_000)


def rerank(ratings: DataFrame, sim: DataFrame, n: int = 10) -> DataFrame:
    """Scores each candidate of each rating against the user's history so far:
    ``mean(score * sim(candidate, item)) + ln(1 + high) - ln(1 + low)`` with a missing
    similarity counted as 0, then ranks the rating's candidates by score.

    Users are dealt to tasks with their ratings and candidates. Each task reads the
    neighbour lists once, so no pair of a candidate and a past rating is ever shuffled.
    """
    spark = ratings.sparkSession
    neighbors = staged(neighbor_lists(sim), "neighbors")
    asked = candidate_lists(ratings, neighbors, n).drop("similarities")
    tasks = max(spark.sparkContext.defaultParallelism, ratings.count() // SCORED_RATINGS + 1)
    of_user = F.pmod(F.xxhash64("user_id"), F.lit(tasks)).cast("int")
    history = ratings.where(F.col("score").isNotNull()).withColumn("task", of_user)
    lists = neighbors.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    rows = history.unionByName(asked.withColumn("task", of_user), allowMissingColumns=True)
    rows = rows.unionByName(lists, allowMissingColumns=True).repartitionById(tasks, "task")
    rows = rows.sortWithinPartitions(F.col("neighbor_ids").isNotNull()).drop("task")
    scored = rows.mapInArrow(
        _score_histories,
        "user_id long, product_id long, rated_at long, m long, candidate_ids array<long>, scores array<double>",
    )
    # Scores equal in exact arithmetic can differ in the last bits depending on summation
    # order; ranking on the score rounded to 1e-9 breaks such ties by candidate id.
    ranked = F.sort_array(F.zip_with(
        "candidate_ids", "scores",
        lambda c, s: F.struct((-F.round(s, 9)).alias("by"), c.alias("candidate_id"), s.alias("score")),
    ))
    copies = scored.where(F.col("scores").isNotNull()).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("m").cast("int"))))
    return copies.select("user_id", "product_id", "rated_at", F.posexplode(ranked).alias("at", "c")).select(
        "user_id", "product_id", "rated_at", "c.candidate_id", "c.score", (F.col("at") + 1).alias("new_rank")
    )


def rerank_candidates(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """Re-scored and re-ranked candidates of every incoming rating (written as the
    online recommendation table at ``output_path``)."""
    r = _ratings(spark, base)
    return publish(rerank(r, similarity_table(r)), output_path)


RERANK_CANDIDATES_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM ratings),
n AS (SELECT product_id, count(*) AS n FROM p GROUP BY 1),
co AS (SELECT a.product_id AS i, b.product_id AS j, count(*) AS co_users
       FROM p a JOIN p b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
s AS (SELECT co.i, co.j, co.co_users / sqrt(CAST(ni.n AS DOUBLE) * nj.n) AS sim
      FROM co JOIN n ni ON ni.product_id = co.i JOIN n nj ON nj.product_id = co.j),
c AS (SELECT r.user_id, r.product_id, r.rated_at, s.j AS candidate_id,
             row_number() OVER (PARTITION BY r.user_id, r.product_id, r.rated_at ORDER BY s.sim DESC, s.j) AS rank
      FROM (SELECT DISTINCT user_id, product_id, rated_at FROM ratings) r JOIN s ON s.i = r.product_id
      WHERE NOT EXISTS (SELECT 1 FROM ratings h WHERE h.user_id = r.user_id AND h.product_id = s.j
                          AND h.rated_at <= r.rated_at)),
h AS (SELECT user_id, product_id AS p, rated_at AS t, score FROM ratings WHERE score IS NOT NULL),
sc AS (
  SELECT c.user_id, c.product_id, c.rated_at, c.candidate_id,
         avg(h.score * coalesce(s.sim, 0.0)) + ln(1 + count(*) FILTER (WHERE h.score > 3))
           - ln(1 + count(*) FILTER (WHERE h.score <= 3)) AS score
  FROM c JOIN h ON h.user_id = c.user_id AND h.t <= c.rated_at
  LEFT JOIN s ON s.i = c.candidate_id AND s.j = h.p
  WHERE c.rank <= 10
  GROUP BY 1, 2, 3, 4),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id, product_id, rated_at
                                   ORDER BY round(score, 9) DESC, candidate_id) AS new_rank FROM sc)
SELECT r.user_id, r.product_id, r.rated_at, k.candidate_id, k.score, CAST(k.new_rank AS INTEGER) AS new_rank
FROM ratings r JOIN k ON k.user_id = r.user_id AND k.product_id = r.product_id AND k.rated_at = r.rated_at
"""
