"""Landed upsert files: validation, quality, coercion and all-or-nothing merges.

Each landed CSV file arrives as table rows (file_name, line_no, received_at,
then the raw field text). A file is one batch: it is applied whole or not
at all, and files apply in order of (received_at, file_name). Because a
later file's line replaces an earlier one whole, applying the accepted files
one after another equals keeping, per key, the accepted line that is last in
(received_at, file_name, line_no) order. That is one grouped aggregation
over all files, not a loop over them, so the work spreads across the cluster
however many files land.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegraph.functions.coerce import empty_to_null, finite_number, is_empty, is_finite_number, iso_timestamp
from tablegraph.operators.dedup import last_per_key
from tablegraph.operators.merge import multiset_diff_counts, upsert, upsert_outcomes
from tablegraph.operators.endpoints import dangling_edges
from tablegraph.plans.commerce import EDGE_COLUMNS, PRODUCT, TRANSACTION, USER, Sources, edge_table, loaded_edges
from tablegraph.plans.store import GraphStore
from tablegraph.session import checkpoint_root, read_table, use_utc, work_dir

FILE_ORDER = ["received_at", "file_name", "line_no"]


@dataclass(frozen=True)
class FeedRules:
    """What makes a landed line invalid, per column."""

    feed: str
    table: str
    key: tuple[str, ...]
    id_columns: tuple[str, ...]
    number_columns: tuple[str, ...] = ()
    # Timestamps that must parse; '' is a violation.
    required_timestamps: tuple[str, ...] = ()
    # Timestamps that may be '' (or null); any other text must parse.
    optional_timestamps: tuple[str, ...] = ()

    def violations(self) -> Column:
        """ARRAY<STRUCT<column_name, reason>> of the line's violations."""
        checks = []
        for c in self.id_columns:
            checks.append(F.when(is_empty(F.col(c)), F.struct(F.lit(c).alias("column_name"),
                                                              F.lit("empty_id").alias("reason"))))
        for c in self.number_columns:
            checks.append(F.when(~is_finite_number(F.col(c)), F.struct(F.lit(c).alias("column_name"),
                                                                       F.lit("bad_number").alias("reason"))))
        for c in self.required_timestamps:
            checks.append(F.when(iso_timestamp(F.col(c)).isNull(),
                                 F.struct(F.lit(c).alias("column_name"), F.lit("bad_timestamp").alias("reason"))))
        for c in self.optional_timestamps:
            bad = ~is_empty(F.col(c)) & iso_timestamp(F.col(c)).isNull()
            checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"),
                                               F.lit("bad_timestamp").alias("reason"))))
        return F.filter(F.array(*checks), lambda x: x.isNotNull())


USER_FEED = FeedRules("users", "user_feed", ("user_id",), ("user_id",), optional_timestamps=("created_at",))
PRODUCT_FEED = FeedRules("products", "product_feed", ("product_id",), ("product_id",),
                         number_columns=("price",), optional_timestamps=("created_at",))
PURCHASE_FEED = FeedRules("transactions", "purchase_feed", ("user_id", "product_id", "txn_id"),
                          ("txn_id", "user_id", "product_id"), number_columns=("amount",),
                          required_timestamps=("txn_timestamp",))
FEEDS = (USER_FEED, PRODUCT_FEED, PURCHASE_FEED)

# SQL for the rules, shared by the reference queries below.
NUMBER_SQL = r"regexp_full_match({c}, '^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *$') AND isfinite(try_cast(trim({c}) AS DOUBLE))"
ISO_SQL = r"(CASE WHEN regexp_full_match({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN try_cast({c} AS TIMESTAMPTZ) END)"


def _num_sql(c: str) -> str:
    return "coalesce(" + NUMBER_SQL.format(c=c) + ", false)"


def _iso_sql(c: str) -> str:
    return ISO_SQL.format(c=c)


# ---------------------------------------------------------------- validation


def marked_lines(lines: DataFrame, rules: FeedRules) -> DataFrame:
    """Feed lines with ``_violations`` (array) and ``_bad`` (boolean)."""
    return lines.withColumn("_violations", rules.violations()).withColumn("_bad", F.size("_violations") > 0)


def file_verdicts(lines: DataFrame, rules: FeedRules) -> DataFrame:
    """One row per file: feed, file_name, received_at, lines, bad_lines,
    repeated (lines minus distinct keys) and accepted (no bad line)."""
    m = marked_lines(lines, rules)
    return m.groupBy("file_name").agg(
        F.lit(rules.feed).alias("feed"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_bad").alias("bad_lines"),
        F.countDistinct(*[F.col(k) for k in rules.key]).alias("_keys"),
    ).select(
        "feed", "file_name", "received_at", "lines", "bad_lines",
        (F.col("lines") - F.col("_keys")).alias("repeated"),
        (F.col("bad_lines") == 0).alias("accepted"),
    )


def accepted_lines(lines: DataFrame, rules: FeedRules) -> DataFrame:
    """Lines of the files with no violating line, every line of a file counted."""
    verdicts = file_verdicts(lines, rules).where("accepted").select("file_name")
    return lines.join(verdicts, "file_name", "left_semi")


def violation_counts(lines: DataFrame, rules: FeedRules) -> DataFrame:
    """Violating lines per file, column and reason; a file listed here is refused whole."""
    m = marked_lines(lines, rules).where("_bad")
    v = m.select("file_name", F.explode("_violations").alias("v"))
    return v.groupBy("file_name", F.col("v.column_name").alias("column_name"), F.col("v.reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def validate_feed_batches(spark: SparkSession, base: str) -> DataFrame:
    """Violations per file, column and reason over all three feeds."""
    parts = [violation_counts(read_table(spark, base, r.table), r) for r in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def _violation_sql(table: str, column: str, reason: str, bad: str) -> str:
    return (f"SELECT file_name, '{column}' AS column_name, '{reason}' AS reason, count(*) AS rows "
            f"FROM {table} WHERE {bad} GROUP BY file_name")


VALIDATE_FEED_BATCHES_SQL = "\nUNION ALL\n".join(
    [_violation_sql(r.table, c, "empty_id", f"({c} IS NULL OR {c} = '')") for r in FEEDS for c in r.id_columns]
    + [_violation_sql(r.table, c, "bad_number", f"NOT {_num_sql(c)}") for r in FEEDS for c in r.number_columns]
    + [_violation_sql(r.table, c, "bad_timestamp", f"{_iso_sql(c)} IS NULL")
       for r in FEEDS for c in r.required_timestamps]
    + [_violation_sql(r.table, c, "bad_timestamp", f"({c} IS NOT NULL AND {c} <> '' AND {_iso_sql(c)} IS NULL)")
       for r in FEEDS for c in r.optional_timestamps]
)


def feed_file_quality(spark: SparkSession, base: str) -> DataFrame:
    """One quality row per landed file of the three feeds."""
    parts = [file_verdicts(read_table(spark, base, r.table), r) for r in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def _bad_sql(r: FeedRules) -> str:
    conds = [f"({c} IS NULL OR {c} = '')" for c in r.id_columns]
    conds += [f"NOT {_num_sql(c)}" for c in r.number_columns]
    conds += [f"{_iso_sql(c)} IS NULL" for c in r.required_timestamps]
    conds += [f"({c} IS NOT NULL AND {c} <> '' AND {_iso_sql(c)} IS NULL)" for c in r.optional_timestamps]
    return " OR ".join(conds)


def _quality_sql(r: FeedRules) -> str:
    keys = ", ".join(r.key)
    return (f"SELECT '{r.feed}' AS feed, file_name, min(received_at) AS received_at, count(*) AS lines, "
            f"count(*) FILTER (WHERE {_bad_sql(r)}) AS bad_lines, "
            f"count(*) - count(DISTINCT ({keys})) FILTER (WHERE {' AND '.join(k + ' IS NOT NULL' for k in r.key)}) AS repeated, "
            f"count(*) FILTER (WHERE {_bad_sql(r)}) = 0 AS accepted FROM {r.table} GROUP BY file_name")


FEED_FILE_QUALITY_SQL = "\nUNION ALL\n".join(_quality_sql(r) for r in FEEDS)


# ----------------------------------------------------------------- coercion


def coerce_feed_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Product feed prices parsed to doubles, with a validity flag."""
    lines = read_table(spark, base, "product_feed")
    return lines.select(
        "file_name", "line_no", F.col("price").alias("price_text"),
        finite_number("price").alias("price"), is_finite_number("price").alias("valid"),
    )


COERCE_FEED_NUMBERS_SQL = f"""
SELECT file_name, line_no, price AS price_text,
       CASE WHEN {_num_sql('price')} THEN try_cast(trim(price) AS DOUBLE) END AS price,
       {_num_sql('price')} AS valid
FROM product_feed
"""


def coerce_feed_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Transaction feed timestamps parsed to UTC instants, with a validity flag."""
    lines = read_table(spark, base, "purchase_feed")
    ts = iso_timestamp("txn_timestamp")
    return lines.select(
        "file_name", "line_no", F.col("txn_timestamp").alias("ts_text"), ts.alias("ts"),
        F.coalesce(ts.isNotNull(), F.lit(False)).alias("valid"),
    )


COERCE_FEED_TIMESTAMPS_SQL = f"""
SELECT file_name, line_no, txn_timestamp AS ts_text, {_iso_sql('txn_timestamp')} AS ts,
       {_iso_sql('txn_timestamp')} IS NOT NULL AS valid
FROM purchase_feed
"""


# ------------------------------------------------------------- line picking


def last_row_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct user_id text, the last user_feed line in file order, whole."""
    lines = read_table(spark, base, "user_feed").where(F.col("user_id").isNotNull())
    return last_per_key(lines, ["user_id"], FILE_ORDER).select(
        "user_id", "file_name", "line_no", "username", "email", "created_at"
    )


LAST_ROW_PER_USER_SQL = """
SELECT user_id, file_name, line_no, username, email, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
  FROM user_feed WHERE user_id IS NOT NULL) t
WHERE rn = 1
"""


def typed_users(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """User feed lines as User rows: '' text becomes null, created_at to UTC.

    ``keep`` names extra columns to pass through unchanged.
    """
    return lines.select(
        "user_id",
        empty_to_null("username").alias("username"),
        empty_to_null("email").alias("email"),
        iso_timestamp("created_at").alias("created_at"),
        *keep,
    )


def typed_products(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return lines.select(
        "product_id",
        empty_to_null("category").alias("category"),
        finite_number("price").alias("price"),
        iso_timestamp("created_at").alias("created_at"),
        *keep,
    )


def typed_edges(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return lines.select(
        "user_id", "product_id", "txn_id",
        finite_number("amount").alias("amount"),
        iso_timestamp("txn_timestamp").alias("txn_timestamp"),
        *keep,
    )


def winning_lines(lines: DataFrame, key) -> DataFrame:
    """Per key, the line last in (received_at, file_name, line_no) order."""
    return last_per_key(lines, list(key), FILE_ORDER)


# ------------------------------------------------------- single-batch upserts


def earliest_file(lines: DataFrame) -> DataFrame:
    """Lines of the file received first (ties broken by file_name)."""
    first = lines.select("received_at", "file_name").distinct().orderBy("received_at", "file_name").limit(1)
    return lines.join(first.select("file_name"), "file_name", "left_semi")


def _first_user_batch(spark: SparkSession, base: str) -> DataFrame:
    lines = earliest_file(read_table(spark, base, "user_feed"))
    lines = lines.where(~is_empty(F.col("user_id")))
    return typed_users(winning_lines(lines, ["user_id"]))


def upsert_vertices(spark: SparkSession, base: str) -> DataFrame:
    """The earliest user file merged into users: new ids inserted, known ones replaced whole."""
    users = read_table(spark, base, "users")
    return upsert(users, _first_user_batch(spark, base), ["user_id"])


_FIRST_USER_BATCH_SQL = f"""
WITH first_file AS (SELECT file_name FROM user_feed ORDER BY received_at, file_name LIMIT 1),
batch AS (
  SELECT user_id, nullif(username, '') AS username, nullif(email, '') AS email,
         {_iso_sql('created_at')} AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn
    FROM user_feed WHERE file_name IN (SELECT file_name FROM first_file) AND user_id <> '') t
  WHERE rn = 1)
"""

UPSERT_VERTICES_SQL = _FIRST_USER_BATCH_SQL + """
SELECT * FROM users WHERE user_id NOT IN (SELECT user_id FROM batch)
UNION ALL SELECT * FROM batch
"""


def upsert_report(spark: SparkSession, base: str) -> DataFrame:
    """Inserted, updated, unchanged and untouched counts of the first user batch."""
    users = read_table(spark, base, "users")
    return upsert_outcomes(users, _first_user_batch(spark, base), ["user_id"])


UPSERT_REPORT_SQL = _FIRST_USER_BATCH_SQL + """
, j AS (
  SELECT CASE WHEN u.user_id IS NULL THEN 'inserted' WHEN b.user_id IS NULL THEN 'untouched'
              WHEN u.username IS NOT DISTINCT FROM b.username AND u.email IS NOT DISTINCT FROM b.email
                   AND u.created_at IS NOT DISTINCT FROM b.created_at THEN 'unchanged'
              ELSE 'updated' END AS outcome
  FROM users u FULL OUTER JOIN batch b ON u.user_id = b.user_id),
o AS (SELECT * FROM (VALUES ('inserted'), ('updated'), ('unchanged'), ('untouched')) v(outcome))
SELECT o.outcome, count(j.outcome) AS rows FROM o LEFT JOIN j ON j.outcome = o.outcome GROUP BY o.outcome
"""


def _valid_purchase_lines(lines: DataFrame) -> DataFrame:
    ok = (~is_empty(F.col("txn_id")) & ~is_empty(F.col("user_id")) & ~is_empty(F.col("product_id"))
          & is_finite_number(F.col("amount")) & iso_timestamp(F.col("txn_timestamp")).isNotNull())
    return lines.where(ok)


def upsert_edges(spark: SparkSession, base: str) -> DataFrame:
    """Valid purchase feed lines merged into the edge table on edge identity.

    Invalid lines are dropped one by one; the latest file's line wins per
    identity, a new txn_id on a known pair adds a parallel edge, and no
    endpoint check is made.
    """
    current = edge_table(read_table(spark, base, "purchases"))
    lines = _valid_purchase_lines(read_table(spark, base, "purchase_feed"))
    batch = typed_edges(winning_lines(lines, ["user_id", "product_id", "txn_id"]))
    return upsert(current, batch, ["user_id", "product_id", "txn_id"])


UPSERT_EDGES_SQL = f"""
WITH current AS (
  SELECT user_id, product_id, txn_id, amount, txn_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id, txn_id
                                 ORDER BY txn_timestamp DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM purchases WHERE user_id IS NOT NULL AND product_id IS NOT NULL) t WHERE rn = 1),
batch AS (
  SELECT user_id, product_id, txn_id, try_cast(trim(amount) AS DOUBLE) AS amount,
         {_iso_sql('txn_timestamp')} AS txn_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id, txn_id
                                 ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
    FROM purchase_feed
    WHERE txn_id <> '' AND user_id <> '' AND product_id <> '' AND {_num_sql('amount')}
      AND {_iso_sql('txn_timestamp')} IS NOT NULL) t WHERE rn = 1)
SELECT c.* FROM current c
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.user_id = c.user_id AND b.product_id = c.product_id
                  AND b.txn_id = c.txn_id)
UNION ALL SELECT * FROM batch
"""

REDELIVERED_FILES_SQL = """
WITH content AS (
  SELECT file_name, min(received_at) AS received_at, count(*) AS lines,
         string_agg(concat_ws(chr(1), line_no::VARCHAR, coalesce(txn_id, chr(0)), coalesce(user_id, chr(0)),
                              coalesce(product_id, chr(0)), coalesce(amount, chr(0)),
                              coalesce(txn_timestamp, chr(0))), chr(2) ORDER BY line_no) AS body
  FROM purchase_feed GROUP BY file_name),
ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY lines, body ORDER BY received_at, file_name) AS original_file
  FROM content)
SELECT file_name, original_file, lines FROM ranked WHERE file_name <> original_file
"""

# ---------------------------------------------------- all-or-nothing feeds


def apply_user_feed(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted user files applied in order onto ``users``."""
    accepted = accepted_lines(lines, USER_FEED)
    return upsert(users, typed_users(winning_lines(accepted, ["user_id"])), ["user_id"])


def apply_product_feed(products: DataFrame, lines: DataFrame) -> DataFrame:
    accepted = accepted_lines(lines, PRODUCT_FEED)
    return upsert(products, typed_products(winning_lines(accepted, ["product_id"])), ["product_id"])


def fingerprints(lines: DataFrame, content: list[str]) -> DataFrame:
    """(file_name, received_at, lines, _h1, _h2): each file's line count and two
    independent 64-bit XORs of its line hashes, which tell contents apart."""
    fields = [F.col("line_no"), *[F.coalesce(F.col(c), F.lit("\u0000null")) for c in content]]
    return lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64(*fields)).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), *fields)).alias("_h2"),
    )


def redelivered(lines: DataFrame, content: list[str]) -> DataFrame:
    """Files whose lines repeat an earlier file exactly: (file_name, original_file, lines).

    Files are grouped by fingerprint, the earliest file of a group is the
    original, and each candidate is then confirmed line by line, so a hash
    collision can never drop a file.
    """
    prints = fingerprints(lines, content)
    first = F.min(F.struct("received_at", "file_name")).over(Window.partitionBy("lines", "_h1", "_h2"))
    cands = prints.withColumn("_orig", first["file_name"]).where(F.col("_orig") != F.col("file_name"))
    cands = cands.select("file_name", F.col("_orig").alias("original_file"), "lines")
    # Confirm: every line of the candidate equals the original's line of the same number.
    a = lines.select("file_name", "line_no", *content)
    b = lines.select(F.col("file_name").alias("original_file"), "line_no",
                     *[F.col(c).alias(f"_o_{c}") for c in content])
    pairs = cands.join(a, "file_name").join(b, ["original_file", "line_no"], "left")
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in content])
    matched = pairs.groupBy("file_name", "original_file", "lines").agg(
        F.count_if(same).alias("_same")
    )
    return matched.where(F.col("_same") == F.col("lines")).select("file_name", "original_file", "lines")


PURCHASE_CONTENT = ["txn_id", "user_id", "product_id", "amount", "txn_timestamp"]


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    """Purchase feed files that repeat an earlier file line by line."""
    return redelivered(read_table(spark, base, "purchase_feed"), PURCHASE_CONTENT)


def accepted_purchase_lines(lines: DataFrame, skip_redelivered: bool = True) -> DataFrame:
    """Lines of the purchase files that pass validation and are not a resend.

    The list of such files (one row per file) is checkpointed once, so the
    validation and the redelivery check run a single time however often the
    accepted lines are used afterwards.
    """
    keep = file_verdicts(lines, PURCHASE_FEED).where("accepted").select("file_name")
    if skip_redelivered:
        keep = keep.join(redelivered(lines, PURCHASE_CONTENT).select("file_name"), "file_name", "left_anti")
    checkpoint_root(lines.sparkSession)
    return lines.join(keep.checkpoint(), "file_name", "left_semi")


def apply_purchase_feed(edges: DataFrame, accepted: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted purchase lines (see :func:`accepted_purchase_lines`) applied onto ``edges``.

    Lines whose user or product is not a vertex are dropped before the
    winner per identity is chosen. Files that repeat an earlier file exactly
    are left out, so a redelivery can never undo a change made in between.
    """
    present = accepted.join(users.select("user_id"), "user_id", "left_semi").join(
        products.select("product_id"), "product_id", "left_semi"
    )
    batch = typed_edges(winning_lines(present, ["user_id", "product_id", "txn_id"]))
    return upsert(edges.select(*EDGE_COLUMNS), batch.select(*EDGE_COLUMNS), ["user_id", "product_id", "txn_id"])


def _load_users(store: GraphStore, spark: SparkSession, base: str) -> DataFrame:
    lines = read_table(spark, base, "user_feed")
    store.write_rejects("user_feed_refused", violation_counts(lines, USER_FEED))
    return store.write(USER, apply_user_feed(read_table(spark, base, "users"), lines), check=False)


def _load_products(store: GraphStore, spark: SparkSession, base: str) -> DataFrame:
    lines = read_table(spark, base, "product_feed")
    store.write_rejects("product_feed_refused", violation_counts(lines, PRODUCT_FEED))
    return store.write(PRODUCT, apply_product_feed(read_table(spark, base, "products"), lines), check=False)


def upsert_users_from_feed(spark: SparkSession, base: str) -> DataFrame:
    """All user files, each all-or-nothing, applied onto users; refused files
    are listed with their violations and the merged table is written."""
    return _load_users(GraphStore(spark, work_dir(spark, "users-from-feed")), spark, base)


def upsert_products_from_feed(spark: SparkSession, base: str) -> DataFrame:
    """All product files, each all-or-nothing, applied onto products."""
    return _load_products(GraphStore(spark, work_dir(spark, "products-from-feed")), spark, base)


def upsert_purchases_from_feed(spark: SparkSession, base: str) -> DataFrame:
    """Vertex feeds first, then all purchase files onto the edges whose ends exist.

    The vertex tables are written and read back before any edge is checked;
    accepted lines whose user or product is missing are written aside with
    the reason, and the merged edge table is written.
    """
    store = GraphStore(spark, work_dir(spark, "graph-from-feed"))
    users = _load_users(store, spark, base)
    products = _load_products(store, spark, base)
    edges = loaded_edges(Sources(users, products, read_table(spark, base, "purchases")))
    lines = read_table(spark, base, "purchase_feed")
    store.write_rejects("purchase_feed_refused", violation_counts(lines, PURCHASE_FEED))
    accepted = accepted_purchase_lines(lines)
    store.write_rejects("Transaction_lines", dangling_edges(accepted, users, products, "user_id", "product_id"))
    return store.write(TRANSACTION, apply_purchase_feed(edges, accepted, users, products), check=False)


def _accepted_sql(r: FeedRules) -> str:
    return (f"(SELECT file_name FROM {r.table} GROUP BY file_name "
            f"HAVING count(*) FILTER (WHERE {_bad_sql(r)}) = 0)")


UPSERT_USERS_FROM_FEED_SQL = f"""
WITH batch AS (
  SELECT user_id, nullif(username, '') AS username, nullif(email, '') AS email,
         {_iso_sql('created_at')} AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
    FROM user_feed WHERE file_name IN {_accepted_sql(USER_FEED)}) t
  WHERE rn = 1)
SELECT * FROM users WHERE user_id NOT IN (SELECT user_id FROM batch)
UNION ALL SELECT * FROM batch
"""

UPSERT_PRODUCTS_FROM_FEED_SQL = f"""
WITH batch AS (
  SELECT product_id, nullif(category, '') AS category, try_cast(trim(price) AS DOUBLE) AS price,
         {_iso_sql('created_at')} AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
    FROM product_feed WHERE file_name IN {_accepted_sql(PRODUCT_FEED)}) t
  WHERE rn = 1)
SELECT * FROM products WHERE product_id NOT IN (SELECT product_id FROM batch)
UNION ALL SELECT * FROM batch
"""


GRAPH_STATE_DIFF_SQL = _FIRST_USER_BATCH_SQL + """
, after_users AS (
  SELECT * FROM users WHERE user_id NOT IN (SELECT user_id FROM batch) UNION ALL SELECT * FROM batch)
SELECT 'User' AS type_name,
       (SELECT count(*) FROM (SELECT * FROM after_users EXCEPT ALL SELECT * FROM users)) AS added,
       (SELECT count(*) FROM (SELECT * FROM users EXCEPT ALL SELECT * FROM after_users)) AS removed
UNION ALL SELECT 'Product', 0, 0
UNION ALL SELECT 'Transaction', 0, 0
"""


def graph_state_diff(spark: SparkSession, base: str) -> DataFrame:
    """Rows added and removed per type when the first user batch is merged."""
    src = Sources.read(spark, base)
    edges = loaded_edges(src)
    after_users = upsert(src.users, _first_user_batch(spark, base), ["user_id"])
    pairs = [("User", src.users, after_users), ("Product", src.products, src.products),
             ("Transaction", edges, edges)]
    parts = [multiset_diff_counts(b, a).select(F.lit(n).alias("type_name"), "added", "removed")
             for n, b, a in pairs]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------ late arrivals

LAG_BANDS = [  # (band, upper bound in seconds, exclusive); the last band is open
    ("future", 0),
    ("under_1h", 3600),
    ("1h_to_1d", 86400),
    ("1d_to_7d", 7 * 86400),
    ("7d_to_30d", 30 * 86400),
    ("over_30d", None),
]


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Transaction lines per UTC arrival day and lag band, with the largest lag."""
    use_utc(spark)
    lines = read_table(spark, base, "purchase_feed")
    ts = iso_timestamp("txn_timestamp")
    lagged = lines.select(
        F.to_date("received_at").alias("arrival_day"),
        (F.unix_micros("received_at") - F.unix_micros(ts)).alias("lag_us"),
    ).where(F.col("lag_us").isNotNull())
    band = None
    for name, upper in LAG_BANDS:
        cond = F.col("lag_us") < F.lit(upper * 1_000_000) if upper is not None else F.lit(True)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    return lagged.groupBy("arrival_day", band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("lag_us").alias("_max_us"),
    ).select("arrival_day", "band", "lines", F.expr("_max_us div 1000000").cast("long").alias("max_lag_seconds"))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH l AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_day,
         epoch_us(received_at) - epoch_us({_iso_sql('txn_timestamp')}) AS lag_us
  FROM purchase_feed WHERE {_iso_sql('txn_timestamp')} IS NOT NULL)
SELECT arrival_day,
       CASE WHEN lag_us < 0 THEN 'future' WHEN lag_us < 3600000000 THEN 'under_1h'
            WHEN lag_us < 86400000000 THEN '1h_to_1d' WHEN lag_us < 604800000000 THEN '1d_to_7d'
            WHEN lag_us < 2592000000000 THEN '7d_to_30d' ELSE 'over_30d' END AS band,
       count(*) AS lines, CAST(trunc(max(lag_us) / 1000000) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY 1, 2
"""
