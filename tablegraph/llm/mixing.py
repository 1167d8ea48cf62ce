"""Mixes sources by temperature, within a repetition limit.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they come) and normalised. The exponent is found by
bisection: the smallest that keeps entropy and repetition within their targets.
Every source is then laid out as permutations of its documents, whole ones and
a last one cut where its token budget ends, and all sources are interleaved in
blocks that hold each in its weight.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.llm.common import BLANK_RUN, BLANKS, stored

SLICE_BITS = 12
SLICES = 1 << SLICE_BITS


def word_count(text: Column) -> Column:
    """Words between ASCII white space, as a stand-in for tokens."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, BLANK_RUN))).cast("long")


@dataclass(frozen=True)
class MixTargets:
    """``max_repeats``: how often a source may be seen against the least seen.
    ``entropy``: the most entropy, in nats, that the weights may have.
    ``budget``: tokens of the whole mix; by default the least repeated source
    is seen exactly once, so no document is lost."""

    max_repeats: float | None = 2.0
    entropy: float | None = None
    budget: int | None = None


def find_exponent(sizes: DataFrame, targets: MixTargets, precision: float = 1e-6) -> float:
    """The smallest exponent in [0, 1] that meets ``targets``; 1 if none does.

    ``sizes`` has a positive ``share`` for each source. Entropy and repetition
    both fall as the exponent grows, so a bracket narrows to the answer. One
    pass over the sources tests 63 points of the bracket at once.
    """
    low, high = 0.0, 1.0
    while high - low > precision:
        points = F.array(*(F.lit(low + (high - low) * k / 64) for k in range(64)))
        powers = sizes.select("share", F.explode(points).alias("e"))
        got = powers.groupBy("e").agg(
            F.sum(F.pow("share", "e")).alias("z"), F.sum(F.pow("share", "e") * F.log("share")).alias("g"),
            F.max(F.pow("share", F.col("e") - 1)).alias("most"), F.min(F.pow("share", F.col("e") - 1)).alias("least"))
        fits = [high]
        for r in got.collect():  # 64 rows
            entropy = math.log(r.z) - r.e * r.g / r.z
            if (targets.max_repeats is None or r.most / r.least <= targets.max_repeats * (1 + 1e-12)) and (
                    targets.entropy is None or entropy <= targets.entropy + 1e-12):
                fits.append(r.e)
        best = min(fits)
        if best == low:
            return low
        low, high = max(low, best - (high - low) / 64), best
    return high


def plan_mix(counted: DataFrame, targets: MixTargets) -> DataFrame:
    """(source, weight, repeats, whole, cut, tokens) for each source with tokens.

    ``counted`` has source, place and tokens for each document; ``place`` is
    its random place in the source's permutation, in [0, 2^24). ``whole``
    permutations are complete; of the next one, documents placed below ``cut``
    belong to the mix. The cut is where the running token sum reaches the
    budget, found from sums over slices of places, first coarse and then fine.
    """
    sizes = counted.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    sizes = stored(sizes, "mix-sizes")
    total = sizes.agg(F.sum("tokens")).first()[0]
    if not total:
        return sizes.selectExpr("source", "0D AS weight", "1D AS repeats", "1L AS whole", "0L AS cut", "tokens")
    shares = sizes.withColumn("share", F.col("tokens") / F.lit(float(total)))
    e = find_exponent(shares, targets)
    sums = shares.agg(F.sum(F.pow("share", F.lit(e))), F.min(F.pow("share", F.lit(e - 1)))).first()
    seen = F.pow("share", F.lit(e - 1)) / sums[1] if targets.budget is None else (
        F.pow("share", F.lit(e)) / sums[0] * targets.budget / F.col("tokens"))
    plan = shares.select("source", (F.pow("share", F.lit(e)) / sums[0]).alias("weight"),
                         F.round(seen, 9).alias("repeats"), "tokens")
    plan = plan.withColumn("whole", F.floor("repeats")).withColumn(
        "left", (F.col("repeats") - F.col("whole")) * F.col("tokens")).withColumn("cut", F.lit(0).cast("long"))
    running = Window.partitionBy("source").orderBy("slice")
    for width in (SLICES, 1):
        inside = counted.join(plan.select("source", "cut", "left"), "source").where(
            (F.col("left") > 0) & (F.col("place") >= F.col("cut")) & (F.col("place") < F.col("cut") + width * SLICES))
        slices = inside.groupBy("source", "left", F.floor(F.col("place") / width).alias("slice")).agg(
            F.sum("tokens").alias("n"))
        run = slices.withColumn("n", F.sum("n").over(running)).where(F.col("n") <= F.col("left"))
        step = run.groupBy("source").agg((F.max("slice") * width + width).alias("to"), F.max("n").alias("used"))
        plan = stored(plan.join(step, "source", "left").select(
            "source", "weight", "repeats", "tokens", "whole",
            (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"), F.coalesce("to", "cut").alias("cut")), "mix-plan")
    return plan.select("source", "weight", "repeats", "whole", "cut", "tokens")


def mix_sources(docs: DataFrame, targets: MixTargets = MixTargets(), block_tokens: int = 1_000_000, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                payload: list[str] | None = None) -> DataFrame:
    """The mix: (``payload`` columns, mix_copy, mix_block, mix_place).

    A document appears once for each permutation it belongs to. Sorting by
    ``mix_place`` (0 to 1) gives the training order; ``mix_block`` numbers its
    blocks of about ``block_tokens`` words. A null source is a source of its
    own. Documents without words cost nothing and appear once. Rows that share
    an id share a place. ``payload`` defaults to id and source.
    """
    source = F.when(F.col(source_col).isNull(), "-").otherwise(F.concat(F.lit("="), source_col))
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(SLICES * SLICES))
    keep = payload or [id_col, source_col]
    counted = stored(docs.select(source.alias("source"), place.alias("place"), word_count(F.col(text_col)).alias("tokens")),
                     "mix-tokens")
    plan = plan_mix(counted, targets)
    size = plan.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_tokens))
    rows = docs.select(F.struct(*keep).alias("row"), source.alias("mix_source"), place.alias("place"))
    named = plan.select(F.col("source").alias("mix_source"), "repeats", "whole", "cut")
    copies = rows.join(named, "mix_source", "left").withColumn(
        "n", F.coalesce(F.col("whole") + F.when(F.col("place") < F.col("cut"), 1).otherwise(0), F.lit(1))).where("n > 0")
    laid = copies.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("mix_copy"),
                         F.coalesce("repeats", F.lit(1.0)).alias("repeats"), "place")
    # Each further permutation has an order of its own; the last one may be shorter than the others.
    before = F.col("mix_copy") - 1
    again = F.pmod(F.xxhash64("place", "mix_copy", F.lit(seed)), F.lit(SLICES * SLICES)) * F.least(
        F.lit(1.0), F.greatest(F.col("repeats") - before, F.lit(0.0)))
    place = F.when(before == 0, F.col("place")).otherwise(again)
    at = F.least(F.lit(1 - 1e-12), (before + place / F.lit(float(SLICES * SLICES))) / F.greatest(
        F.col("repeats"), F.lit(1e-12)))
    return laid.withColumn("mix_place", at).select(
        "row.*", "mix_copy", F.floor(F.col("mix_place") * blocks).alias("mix_block"), "mix_place")
