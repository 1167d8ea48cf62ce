"""Quality rules: fixed limits, then robust multivariate outliers.

Word statistics of each document become a transformed vector. For each language
and source, a minimum-covariance-determinant estimate describes the half of
the documents that lie closest together; a document far from it by Mahalanobis
distance is rejected. All of it runs as column expressions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.llm.common import blank_words, stored

#: Name, transformation, and the least standard deviation taken for it. The
#: floor keeps a statistic that hardly varies from rejecting on small changes.
VECTOR = (
    ("length", "ln(n_words)", 1.5),
    ("word_length", "ln(word_chars / n_words)", 0.08),
    ("symbols", "ln(1 + 10D * n_symbols / n_words)", 0.2),
    ("repeats", "sqrt(n_repeat_words / n_words)", 0.1),
    ("lines", "ln(1 + n_dup_lines)", 0.5),
)
DIM = range(len(VECTOR))


def word_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Words stand between ASCII white space. ``n_repeat_words`` counts words
    inside three-word windows that occur twice or more in the text: windows
    are sorted by 64-bit hash, and neighbours with equal hashes are compared
    word by word. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]"))
    rows = docs.withColumns({
        "_words": blank_words(F.col(text_col)), "_lines": lines,
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long")})
    windows = F.expr("""sort_array(CASE WHEN size(_words) >= 3 THEN transform(sequence(0, size(_words) - 3),
        i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) AS code, i AS at)) ELSE array() END)""")

    def equal(other: str) -> str:
        same = " AND ".join(f"_words[x.at + {k}] = _words[{other}.at + {k}]" for k in range(3))
        return f"x.code = {other}.code AND {same}"

    found = F.expr(f"""filter(_windows, (x, k) -> (k > 0 AND {equal('_windows[k - 1]')})
        OR (k < size(_windows) - 1 AND {equal('_windows[k + 1]')}))""")
    spread = F.flatten(F.transform("_found", lambda x: F.transform(F.array(*map(F.lit, range(3))), lambda k: x["at"] + k)))
    return rows.withColumn("_windows", windows).withColumn("_found", found).withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.size(F.array_distinct(spread)).cast("long"),
    }).drop("_words", "_lines", "_windows", "_found")


def _distance() -> Column:
    """Squared Mahalanobis distance: the deviation times the inverse factor."""
    sums = (sum(F.col(f"w{i}{j}") * (F.col(f"x{j}") - F.col(f"m{j}")) for j in range(i + 1)) for i in DIM)
    return sum(s * s for s in sums)


def _estimate(moments: DataFrame) -> DataFrame:
    """Means m, inverse Cholesky factor w and log determinant from summed moments."""
    mean = {f"m{i}": F.col(f"s{i}") / F.col("n") for i in DIM}
    cov = {f"c{i}{j}": F.col(f"p{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}") + (
        VECTOR[i][2] ** 2 if i == j else 0.0) for i in DIM for j in range(i + 1)}
    out = moments.withColumns(mean).withColumns(cov)
    for i in DIM:  # Cholesky factor l of the covariance, row by row
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(VECTOR[i][2] ** 2 / 100))) if i == j
                                 else rest / F.col(f"l{j}{j}"))
    for i in DIM:  # its inverse w
        for j in range(i + 1):
            out = out.withColumn(f"w{i}{j}", 1 / F.col(f"l{i}{i}") if i == j else -sum(
                F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)) / F.col(f"l{i}{i}"))
    return out.select("group", *(f"m{i}" for i in DIM), *(f"w{i}{j}" for i in DIM for j in range(i + 1)),
                      (2 * sum(F.log(f"l{i}{i}") for i in DIM)).alias("log_det"))


def _moments(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in DIM),
        *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i in DIM for j in range(i + 1)))


def _first_guess(vectors: DataFrame) -> DataFrame:
    """Medians, and the distance to the nearer quartile as each deviation.

    Outliers on one side hardly move either, while they would draw a mean
    towards them so far that no concentration step gets away again.
    """
    parts = vectors.groupBy("group").agg(*(
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in DIM))
    near = {i: F.greatest(F.least(F.col(f"q{i}")[1] - F.col(f"q{i}")[0], F.col(f"q{i}")[2] - F.col(f"q{i}")[1]),
                          F.lit(VECTOR[i][2])) for i in DIM}
    return parts.select("group", *(F.col(f"q{i}")[1].alias(f"m{i}") for i in DIM),
                        *((1 / near[i] if i == j else F.lit(0.0)).alias(f"w{i}{j}") for i in DIM for j in range(i + 1)),
                        F.lit(float("inf")).alias("log_det"))


def robust_estimates(vectors: DataFrame, settled: float = 0.01) -> DataFrame:
    """(group, m, w, log_det): a minimum-covariance-determinant estimate per group.

    Starts from medians and quartiles and repeats concentration steps: keep the
    closest half, estimate anew. One aggregation a step sums the moments in
    narrow bins of distance; the bins that make up the closest half are added
    up, so no row is sorted. Ends when no group's log determinant falls by more
    than ``settled``; the determinants have a floor, so that always comes.
    """
    now = stored(_first_guess(vectors), "quality-estimate")
    upward = Window.partitionBy("group").orderBy("bin")
    while True:
        placed = vectors.join(now, "group").withColumn("bin", F.floor(32 * F.log(_distance() + 1e-3)))
        bins = _moments(placed, ["group", "bin"]).withColumns({
            "below": F.sum("n").over(upward) - F.col("n"), "all": F.sum("n").over(Window.partitionBy("group"))})
        half = bins.where(2 * F.col("below") < F.col("all")).groupBy("group").agg(
            *(F.sum(c).alias(c) for c in bins.columns if c not in ("group", "bin", "below", "all")))
        new = stored(_estimate(half), "quality-estimate")
        fell = new.join(now.select("group", F.col("log_det").alias("before")), "group").where(
            F.col("before") - F.col("log_det") > settled)
        now = new
        if fell.isEmpty():
            return now


def judge_quality(docs: DataFrame, cutoff: float = 55.0, min_group: int = 100, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(doc_id, the statistics, base_failed, distance, kept): one row per document.

    The fixed limits fail texts under 50 words and texts of which more than
    half the words repeat. Others are kept unless their squared distance from
    their language and source exceeds ``cutoff``, in units of the closest
    half's covariance. Sources with under ``min_group`` such documents are
    judged together within their language; a language too small even so keeps
    its documents. Null languages and sources are groups of their own. Repeated
    rows each keep a row; other columns are ignored.
    """
    rows = word_statistics(docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"),
                                       F.col(source_col).alias("source"), F.col(text_col).alias("text"))).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", failed), "quality-statistics")
    named = rows.withColumns({"own": F.to_json(F.struct("lang", "source")), "wide": F.to_json(F.struct("lang"))})
    passed = named.where("NOT base_failed")
    sizes = passed.groupBy("own", "wide").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "group", F.when(F.col("n") >= min_group, F.col("own")).otherwise(F.col("wide")))
    enough = sizes.groupBy("group").agg(F.sum("n").alias("n")).where(F.col("n") >= min_group).select("group")
    groups = stored(sizes.select("own", "group").join(enough, "group"), "quality-groups")
    vectors = stored(passed.join(groups, "own").select(
        "group", *(F.expr(how).alias(f"x{i}") for i, (_, how, _) in enumerate(VECTOR))), "quality-vectors")
    judged = named.join(groups, "own", "left").join(robust_estimates(vectors), "group", "left").withColumns(
        {f"x{i}": F.when(~F.col("base_failed"), F.expr(how)) for i, (_, how, _) in enumerate(VECTOR)})
    return judged.withColumn("distance", _distance()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))).alias("kept"))
