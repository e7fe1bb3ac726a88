"""Products with similar tags: TF-IDF weights per tag and cosine similarity between products.

An index lists each tag's products with their share of the similarity. Products meet on the
tags that they have in common, so those without a common tag are never compared. A tag's
products are cut into groups; each group meets the tag's other products under a key of its
own, so a tag that many products carry is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.recommend import product_tags
from eventide.sources.sinks import staged

#: Products of one tag that stand in one group.
GROUP = 512


def tag_index(tagged: DataFrame) -> DataFrame:
    """(term, product_id, weight, groups): each product's terms, weighted to a vector of length 1.

    ``tagged`` has ``product_id`` and ``tag_text``; terms are the pieces between spaces. A term
    weighs its count in the product times ``ln((N + 1) / (df + 1))``, with all N rows counted.
    Terms that every product has weigh nothing and are left out. ``groups`` is the number of
    groups of the term's products.
    """
    terms = tagged.select("product_id", F.explode(F.split("tag_text", " ")).alias("term")).where("term != ''")
    counts = terms.groupBy("term", "product_id").agg(F.count("*").alias("tf"))
    rarity = counts.groupBy("term").agg(F.count("*").alias("df")).select(
        "term", F.log((F.lit(tagged.count()) + 1) / (F.col("df") + 1)).alias("idf"), F.ceil(F.col("df") / GROUP).alias("groups")
    )
    weighed = counts.join(rarity.where("idf > 0"), "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weighed.groupBy("product_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighed.join(norms, "product_id").select("term", "product_id", (F.col("weight") / F.col("norm")).alias("weight"), "groups")


def similar_products(index: DataFrame) -> DataFrame:
    """(product_id, other_product_id, similarity) for all pairs with a common term, in both orders."""
    own = F.pmod(F.xxhash64("product_id"), F.col("groups")).alias("group")
    members = index.select("term", own, F.col("product_id").alias("a"), F.col("weight").alias("wa"))
    visitors = index.select(
        "term", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"),
        F.col("product_id").alias("b"), F.col("weight").alias("wb"),
    )
    # Each pair meets once, in the group of its smaller product.
    pairs = members.join(visitors, ["term", "group"]).where("a < b").groupBy("a", "b").agg(F.sum(F.col("wa") * F.col("wb")).alias("similarity"))
    order = lambda x, y: F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id"), "similarity")
    return pairs.select(F.inline(F.array(order("a", "b"), order("b", "a"))))


def content_similar_products(spark: SparkSession, base: str) -> DataFrame:
    """The written similarity table that content-based recommendations read."""
    return staged(similar_products(staged(tag_index(product_tags(spark, base)), "tag-index")), "similar-products")


CONTENT_SIMILAR_PRODUCTS_SQL = """
WITH terms AS (SELECT product_id, unnest(string_split(replace(tags, '|', ' '), ' ')) AS term FROM products),
tf AS (SELECT product_id, term, count(*) AS tf FROM terms WHERE term <> '' GROUP BY ALL),
idf AS (SELECT term, ln(((SELECT count(*) FROM products) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY term),
weights AS (SELECT product_id, term, tf * idf AS w FROM tf JOIN idf USING (term) WHERE idf > 0),
norms AS (SELECT product_id, sqrt(sum(w * w)) AS norm FROM weights GROUP BY product_id)
SELECT a.product_id, b.product_id AS other_product_id, sum(a.w * b.w) / (any_value(na.norm) * any_value(nb.norm)) AS similarity
FROM weights a JOIN weights b ON a.term = b.term AND a.product_id <> b.product_id
JOIN norms na ON na.product_id = a.product_id JOIN norms nb ON nb.product_id = b.product_id
GROUP BY ALL
"""
