"""Item pairs that share baskets, without listing a hot basket's pairs.

Counting the baskets two items share is a self-join on the basket, and a
basket holding d items yields d^2/2 pairs in one task. One basket (a user
with a third of all purchases) would then produce nearly every pair of the
catalogue in a single task. So baskets are split by degree:

* light baskets (degree <= ``heavy_degree``) send each of their items the list
  of the others. Lists are dealt by item, over as many partitions as the
  number of pairs asks for, so pairs are counted where they arrive and are
  never shuffled themselves;
* heavy baskets are few (at most links / heavy_degree); items held by the same
  heavy baskets form a group, and a pair's heavy count is the size of the
  intersection of its two groups' basket lists.

Pairs with no light basket in common are only needed when at least two
heavy baskets must be shared; they are found through pairs of heavy baskets,
with each heavy pair's common items salted over ``salt`` buckets so no
single task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.session import stored

PAIRS_PER_TASK = 1_000_000
#: Groups' basket lists with fewer entries than this are sent to every task.
SMALL_GROUPS = 200_000


class _Links:
    """Distinct (item, basket) links with each item's basket count ``n`` and group ``g``.

    ``g`` numbers the item's set of heavy baskets and is null when it has none.
    """

    def __init__(self, links: DataFrame, item: str, basket: str, heavy_degree: int):
        lk = links.select(F.col(item).cast("string").alias("item"), F.col(basket).cast("string").alias("basket"))
        lk = stored(lk.where(F.col("item").isNotNull() & F.col("basket").isNotNull()).distinct(), "links")
        degree = lk.groupBy("basket").agg(F.count(F.lit(1)).alias("d"))
        heavy = lk.join(degree.where(F.col("d") > heavy_degree).select("basket"), "basket", "left_semi")
        sets = heavy.groupBy("item").agg(F.array_sort(F.collect_list("basket")).alias("hs"))
        self.groups = stored(sets.select("hs").distinct().select("hs", F.monotonically_increasing_id().alias("g")), "basket-groups")
        sizes = lk.groupBy("item").agg(F.count(F.lit(1)).cast("int").alias("n"))
        self.items = stored(sizes.join(sets.join(self._small(self.groups), "hs").select("item", "g"), "item", "left"),
                            "basket-items")
        light = lk.join(degree.where(F.col("d") <= heavy_degree).select("basket"), "basket", "left_semi")
        self.baskets = light.join(self.items, "item").groupBy("basket").agg(
            F.array_sort(F.collect_list(F.struct("item", "n", "g"))).alias("m"))
        pairs = degree.where(F.col("d") <= heavy_degree).agg(F.sum(F.col("d") * F.col("d"))).first()[0] or 0
        self.partitions = 1 + pairs // PAIRS_PER_TASK

    def _small(self, groups: DataFrame) -> DataFrame:
        entries = self.groups.agg(F.sum(F.size("hs"))).first()[0] or 0
        return F.broadcast(groups) if entries < SMALL_GROUPS else groups

    def counted(self, lists: DataFrame) -> DataFrame:
        """(a, na, b, nb, shared) from lists of partners ``m`` per item ``a``, each list counting ``w`` baskets."""
        dealt = lists.select("a.*", F.col("m.item").alias("b"), F.col("m.n").alias("nb"), F.col("m.g").alias("gb"), "w") \
            .withColumnsRenamed({"item": "a", "n": "na", "g": "ga"}).repartition(self.partitions, "a")
        each = dealt.select("a", "na", "ga", "w", F.inline(F.arrays_zip("b", "nb", "gb")))
        pairs = each.groupBy("a", "b", "na", "nb", "ga", "gb").agg(F.sum("w").alias("lc"))
        of_a = self._small(self.groups.select(F.col("g").alias("ga"), F.col("hs").alias("ha")))
        of_b = self._small(self.groups.select(F.col("g").alias("gb"), F.col("hs").alias("hb")))
        common = F.when(F.col("ha").isNull() | F.col("hb").isNull(), 0).otherwise(F.size(F.array_intersect("ha", "hb")))
        return pairs.join(of_a, "ga", "left").join(of_b, "gb", "left").select(
            "a", "na", "b", "nb", (F.col("lc") + common).alias("shared"))


def shared_baskets(links: DataFrame, item: str, basket: str, min_shared: int = 2,
                   heavy_degree: int = 1000, salt: int = 16) -> DataFrame:
    """(a, b, shared) for item pairs a < b held together by at least
    ``min_shared`` (>= 2) distinct baskets, with the exact count."""
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2; pairs of a single basket are not bounded")
    lk = _Links(links, item, basket, heavy_degree)
    later = F.expr("transform(m, (x, i) -> struct(x AS a, slice(m, i + 2, size(m)) AS m))")
    light = lk.baskets.select(F.inline(later)).where(F.size("m") > 0).withColumn("w", F.lit(1))

    # Pairs sharing no light basket: at least two heavy baskets in common.
    members = lk.items.join(lk.groups, "g").select(F.struct("item", "n", "g").alias("x"), F.explode(F.expr(
        "flatten(transform(hs, (h, i) -> transform(slice(hs, i + 2, size(hs)), g -> named_struct('h1', h, 'h2', g))))"
    )).alias("hp")).select("x", "hp.h1", "hp.h2")
    left = members.select("h1", "h2", F.col("x").alias("a"), F.pmod(F.xxhash64("x.item"), F.lit(salt)).alias("s"))
    right = members.select("h1", "h2", F.col("x").alias("b"), F.explode(F.sequence(F.lit(0), F.lit(salt - 1))).alias("s"))
    heavy = left.join(right, ["h1", "h2", "s"]).where(F.col("a.item") < F.col("b.item")).select("a", "b").distinct()
    heavy = heavy.select("a", F.array("b").alias("m"), F.lit(0).alias("w"))

    return lk.counted(light.unionByName(heavy)).where(F.col("shared") >= min_shared).select("a", "b", "shared")


def top_jaccard(links: DataFrame, item: str, basket: str, k: int = 5, heavy_degree: int = 1000) -> DataFrame:
    """(item, rank, similar, jaccard): each item's ``k`` most similar items by
    Jaccard similarity of their basket sets, ties to the smaller similar id.

    Partners sharing a light basket are counted through light baskets.
    Partners sharing only heavy baskets are never enumerated per basket:
    inside a group the heavy count with a given item is the same for every
    member, so the similarity falls as the member's basket count grows. A
    member that also shares a light basket is only more similar than that.
    So no member after the first k others, in (basket count, id) order, can
    be among the k most similar through heavy baskets alone.
    """
    lk = _Links(links, item, basket, heavy_degree)
    each = F.expr("transform(m, x -> struct(x AS a, filter(m, y -> y.item != x.item) AS m))")
    met = lk.counted(lk.baskets.select(F.inline(each)).where(F.size("m") > 0).withColumn("w", F.lit(1)))

    first = Window.partitionBy("g").orderBy("n", "item")
    leading = lk.items.where(F.col("g").isNotNull()).withColumn("r", F.row_number().over(first)) \
        .where(F.col("r") <= k + 1).select(F.col("item").alias("b"), F.col("n").alias("nb"), F.col("g").alias("gb"))
    by_basket = lk.groups.select("g", F.explode("hs").alias("h"))
    overlaps = by_basket.join(by_basket.select(F.col("g").alias("gb"), "h"), "h").groupBy("g", "gb").agg(
        F.count(F.lit(1)).alias("shared"))
    heavy = lk.items.join(overlaps.join(leading, "gb"), "g").where(F.col("item") != F.col("b")).select(
        F.col("item").alias("a"), F.col("n").alias("na"), "b", "nb", "shared")

    order = Window.partitionBy("a").orderBy(F.col("jaccard").desc(), F.col("b").asc())

    def best(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)

    def scored(pairs: DataFrame) -> DataFrame:
        return best(pairs.select("a", "b", (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared")))
                                 .alias("jaccard")))

    # A pair found both ways counts with its full number of shared baskets, the larger one.
    both = scored(met).unionByName(scored(heavy)).groupBy("a", "b").agg(F.max("jaccard").alias("jaccard"))
    return best(both).select(F.col("a").alias("item"), "rank", F.col("b").alias("similar"), "jaccard")
