"""Bugs whose title nearly repeats an older bug of the same product.

Titles are compared by their sets of adjacent character pairs.  The join is
exact without comparing all titles: pairs are put in one order, rarest first,
and two sets as similar as asked must share one of their first few.  Rarity is
counted in ``BUCKETS`` hash buckets; it decides how much work the join has, never
its result, and lets every title be put in order where it is.  Bugs with equal sets count as one from the start, since the oldest of
them is the closest older bug of all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def _bucket(feature: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(feature), F.lit(BUCKETS)).cast("int")


def title_features(title: str) -> F.Column:
    """Distinct pairs of adjacent characters, in lower case and without white space; the character itself if there is one only."""
    chars = F.regexp_extract_all(F.regexp_replace(F.lower(title), r"(?U)\s", ""), F.lit("(?s)."), F.lit(0))
    count = F.greatest(F.size(chars) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(chars, F.lit(1), count), F.slice(chars, F.lit(2), count), lambda a, b: F.concat(a, b))
    return F.array_sort(F.array_distinct(F.when(F.size(chars) > 1, pairs).otherwise(chars)))


def bug_duplicate_candidates(bugs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """For each bug with an older one of ``min_similarity`` or more: ``id``, ``duplicate_of`` (the closest, then smallest) and ``similarity``.

    Similarity is the share of common features among all that either title has.
    Bugs without product are compared with each other; empty titles match nothing.
    """
    product = F.struct(F.col("product_id").isNull().alias("none"), F.coalesce("product_id", F.lit(0)).alias("id"))
    featured = bugs.select("id", product.alias("product"), title_features("title").alias("features")).where(F.size("features") > 0)
    # The oldest bug of a set stands for it.
    sets = featured.groupBy("product", "features").agg(F.min("id").alias("first")).withColumn("n", F.size("features")).checkpoint(eager=True)
    copies = featured.join(sets, ["product", "features"]).where("id != first").select("id", F.col("first").alias("duplicate_of"), F.lit(1.0).alias("similarity"))

    counts = dict(sets.select(F.explode("features").alias("f")).groupBy(_bucket(F.col("f"))).count().collect())
    counts = F.split(F.lit(",".join(str(counts.get(k, 0)) for k in range(BUCKETS))), ",").cast("array<long>")
    ordered = F.array_sort(F.transform("features", lambda f: F.struct(F.get(counts, _bucket(f)).alias("sets"), f.alias("feature"))))
    first_few = (F.col("n") - F.ceil(min_similarity * F.col("n") - 1e-9) + 1).cast("int")
    prefix = sets.select("product", "first", "n", F.posexplode(F.slice(ordered, F.lit(1), first_few)).alias("at", "f"))
    # A feature of one set leads to nobody.
    prefix = prefix.where("f.sets > 1").select("product", F.col("f.feature").alias("feature"), "first", "n", "at")
    new, old = prefix.alias("new"), prefix.alias("old")
    # What two sets can have in common from the first shared feature on must be enough; this bounds their sizes too.
    need = min_similarity / (1 + min_similarity) * (F.col("new.n") + F.col("old.n")) - 1e-9
    possible = F.least(F.col("new.n") - F.col("new.at"), F.col("old.n") - F.col("old.at")) >= need
    pairs = new.join(old, ["product", "feature"]).where((F.col("old.first") < F.col("new.first")) & possible)
    pairs = pairs.select(F.col("new.first").alias("id"), F.col("old.first").alias("duplicate_of")).distinct()

    mine, theirs = (sets.select(F.col("first").alias(c), F.col("features").alias(f)) for c, f in (("id", "a"), ("duplicate_of", "b")))
    common = F.size(F.array_intersect("a", "b"))
    pairs = pairs.join(mine, "id").join(theirs, "duplicate_of").select(
        "id", "duplicate_of", (common / (F.size("a") + F.size("b") - common)).alias("similarity")
    ).where(F.col("similarity") >= min_similarity)
    best = pairs.groupBy("id").agg(F.max_by(F.struct("duplicate_of", "similarity"), F.struct("similarity", -F.col("duplicate_of"))).alias("best"))
    return copies.unionByName(best.select("id", "best.*"))


BUG_DUPLICATE_CANDIDATES_SQL = r"""
WITH t AS (SELECT id, product_id, regexp_replace(lower(title), '[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS t FROM bugs),
f AS (SELECT id, product_id, CASE WHEN length(t) > 1 THEN list_distinct([t[i:i + 1] for i in range(1, length(t))]) ELSE [t] END AS f
      FROM t WHERE t != ''),
p AS (SELECT a.id, b.id AS duplicate_of, len(list_intersect(a.f, b.f)) AS k, len(a.f) + len(b.f) AS n
      FROM f a JOIN f b ON a.product_id IS NOT DISTINCT FROM b.product_id AND b.id < a.id)
SELECT DISTINCT ON (id) id, duplicate_of, k / (n - k) AS similarity FROM p WHERE k / (n - k) >= 0.8
ORDER BY id, k / (n - k) DESC, duplicate_of
"""
