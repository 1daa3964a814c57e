"""Shop users and orders: joins at scale, bucketing, generation, summaries, user functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.functions.udfs import register_cube
from plinth.operators.joins import bucket_count, bucketed_join, salted_join, save_bucketed
from plinth.operators.merge import merge_into_table
from plinth.operators.ranking import top_k_ranked
from plinth.sources.tables import load_table
from plinth.workspace import external_table, fingerprint, job_database, job_folder

SLICE_ORDERS = 1_000_000    # order ids looked at together for one user
USER_GROUPS = 64            # parts of the address history that are worked out apart
ORDER_COLUMNS = ["transaction_id", "quantity", "users_id", "amount", "state", "items"]
USER_COLUMNS = ["uid", "login", "email", "user_state"]
# Home states and products a generated user or order is drawn from.
GENERATED_STATES = ("CA", "TX", "NY", "WA", "CO", "AZ")
GENERATED_ITEMS = ("skateboard", "headphones", "camera", "laptop", "bicycle", "watch")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_users").select(*USER_COLUMNS)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_orders").select(*ORDER_COLUMNS)


def exact_money_sum(col: str) -> F.Column:
    """Sum of amounts as a double, added as decimals so that the order of rows does not matter.

    Fifteen decimals are kept.  Values that no such decimal holds (NaN, infinity, above 1e20) make
    it a plain floating-point sum.
    """
    odd = F.isnan(col) | (F.abs(F.col(col)) > 1e20)
    exact = F.sum(F.when(~odd, F.col(col)).try_cast("decimal(38,15)")).cast("double")
    return F.when(F.bool_or(odd), F.sum(col)).otherwise(exact)


def cube_udf_sql(spark: SparkSession, data_dir: str, function_name: str = "cubed",
                 view: str | None = None) -> DataFrame:
    """Every order id with its wrapping 64-bit cube, computed by a SQL-registered function."""
    view = view or f"shop_order_ids_{fingerprint(data_dir)}"
    orders(spark, data_dir).select("transaction_id").createOrReplaceTempView(view)
    name = register_cube(spark, function_name)
    return spark.sql(f"SELECT transaction_id, {name}(transaction_id) AS cubed FROM `{view}`")


def users_orders_sort_merge_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its user, by shuffle and sort-merge; heavy users salted.

    Neither table is broadcast whole.  Users with very many orders are found first; their orders are spread over many tasks by a salt and their user row
    is repeated once per salt, so one busy user cannot pile its orders into a single task.
    """
    o = orders(spark, data_dir)
    u = users(spark, data_dir)
    joined = salted_join(o, u, "users_id", "uid", "inner")
    return joined.select(*ORDER_COLUMNS, *USER_COLUMNS)


def users_orders_bucketed_join(spark: SparkSession, data_dir: str,
                               buckets: int = 8, database: str | None = None) -> DataFrame:
    """Save users and orders bucketed alike on the user key, then join the saved tables.

    Both tables are dropped if present and saved with equally many buckets, users on ``uid``
    and orders on ``users_id`` (both 64-bit), so the join reads co-partitioned files and
    shuffles nothing.  There are ``buckets`` of them, or more if orders are so many that a bucket
    would be too large for a task.  Orders of users with very many of them are joined apart, by
    many tasks.
    """
    db = database or job_database(spark, "users_orders_bucketed_join", data_dir, buckets)
    users_table, orders_table = f"{db}.users_bucketed", f"{db}.orders_bucketed"
    placed = orders(spark, data_dir)
    buckets = bucket_count(placed.count(), buckets)
    save_bucketed(users(spark, data_dir), users_table, "uid", buckets)
    save_bucketed(placed, orders_table, "users_id", buckets)
    joined = bucketed_join(spark, orders_table, users_table, "users_id", "uid")
    return joined.select(*ORDER_COLUMNS, *USER_COLUMNS)


def generate_users_and_orders(spark: SparkSession, n: int, seed: int = 42,
                              partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Users ``0..n`` and orders ``0..n`` in which every order names exactly one user.

    Every value is a hash of the row id and the seed, so the same ``n`` and ``seed`` give
    the same rows under any partitioning; ``spark.range`` spreads the rows over
    ``partitions`` tasks and nothing passes through the driver.
    """
    ids = spark.range(0, n + 1, numPartitions=partitions)
    states = F.array(*[F.lit(s) for s in GENERATED_STATES])
    items = F.array(*[F.lit(i) for i in GENERATED_ITEMS])

    def pick(values, salt: int, count: int):
        return F.element_at(values, (F.pmod(F.xxhash64("id", F.lit(seed), F.lit(salt)),
                                            F.lit(count)) + 1).cast("int"))

    login = F.concat(F.lit("user_"), F.col("id").cast("string"))
    gen_users = ids.select(
        F.col("id").cast("int").alias("uid"), login.alias("login"),
        F.concat(login, F.lit("@example.com")).alias("email"),
        pick(states, 1, len(GENERATED_STATES)).alias("user_state"))
    gen_orders = ids.select(
        F.col("id").cast("int").alias("transaction_id"),
        F.col("id").cast("int").alias("quantity"),
        F.pmod(F.xxhash64("id", F.lit(seed), F.lit(2)), F.lit(n + 1)).cast("int")
        .alias("users_id"),
        (F.col("id") * 2).cast("double").alias("amount"),
        pick(states, 3, len(GENERATED_STATES)).alias("state"),
        pick(items, 4, len(GENERATED_ITEMS)).alias("items"))
    return gen_users, gen_orders


def generate_users_orders(spark: SparkSession, data_dir: str, seed: int = 42,
                          users_table: str | None = None) -> DataFrame:
    """Generate users and orders sized like ``shop_users``; save the users, return the orders."""
    n = load_table(spark, data_dir, "shop_users").count() - 1
    gen_users, gen_orders = generate_users_and_orders(spark, n, seed)
    if users_table is None:
        users_table = f"{job_database(spark, 'generate_users_orders', data_dir, seed)}.users"
    gen_users.write.mode("overwrite").format("parquet").saveAsTable(users_table)
    return gen_orders


def users_missing_email(spark: SparkSession, data_dir: str,
                        table: str | None = None) -> DataFrame:
    """Declare a contacts table, insert every user (nulls kept), list those without email."""
    if table is None:
        table = f"{job_database(spark, 'users_missing_email', data_dir)}.contacts"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} (uid BIGINT, login STRING, email STRING) USING parquet")
    users(spark, data_dir).select("uid", "login", "email").write.insertInto(table)
    return spark.sql(f"SELECT uid, login FROM {table} WHERE email IS NULL")


def _orders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders reduced to one row per user id before any join (partial aggregation)."""
    return orders(spark, data_dir).groupBy("users_id").agg(
        F.count("*").alias("orders"),
        exact_money_sum("amount").alias("amount"))


def state_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user home state: joined orders, their amount and distinct buyers."""
    per_user = _orders_per_user(spark, data_dir)
    u = users(spark, data_dir).select("uid", "user_state")
    joined = per_user.join(u, per_user["users_id"] == u["uid"])
    return joined.groupBy("user_state").agg(
        F.sum("orders").alias("orders"),
        exact_money_sum("amount").alias("amount"),
        F.count("uid").alias("buyers"))


def top_spending_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest total order amount (ties by uid)."""
    per_user = _orders_per_user(spark, data_dir)
    u = users(spark, data_dir).select("uid", "login")
    joined = per_user.join(u, per_user["users_id"] == u["uid"]).select(
        "uid", "login", "orders", F.col("amount").alias("total_amount"))
    ranked = top_k_ranked(joined, k, [F.desc("total_amount"), F.asc("uid")])
    return ranked.withColumn("total_amount", F.col("total_amount").cast("double"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two items, how many users bought both, and how much more often than by chance.

    Orders are first reduced to one row per user and item, so a user with very many orders weighs
    no more than the number of different items, and pairs are counted before they are shuffled.
    """
    bought = orders(spark, data_dir).select("users_id", "items").filter("users_id is not null")
    baskets = bought.filter("items is not null").distinct()
    users_in_all = bought.agg(F.countDistinct("users_id").alias("users_in_all"))
    buyers = baskets.groupBy("items").agg(F.count("*").alias("n"))
    other = baskets.select(F.col("users_id").alias("user_b"), F.col("items").alias("item_b"))
    pairs = (baskets.withColumnRenamed("items", "item_a")
             .join(other, (F.col("users_id") == F.col("user_b")) & (F.col("item_a") < F.col("item_b")))
             .groupBy("item_a", "item_b").agg(F.count("*").alias("buyers")))
    return (pairs.join(buyers.toDF("item_a", "buyers_a"), "item_a").join(buyers.toDF("item_b", "buyers_b"), "item_b")
            .select("item_a", "item_b", "buyers", "buyers_a", "buyers_b",
                    (F.col("buyers") * users_in_all.scalar()
                     / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift")))


def _same_state_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows (users_id, from_order, state, orders) of one state within ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("from_order")
    before = F.lag(F.struct("state")).over(in_order)
    changed = F.when(before["state"].eqNullSafe(F.col("state")) & before.isNotNull(), 0).otherwise(1)
    numbered = runs.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_order))
    return numbered.groupBy(*keys, "run").agg(F.min("from_order").alias("from_order"), F.first("state").alias("state"),
                                              F.sum("orders").alias("orders")).drop("run")


def address_periods(placed: DataFrame) -> DataFrame:
    """Longest runs of neighbouring orders of a user that went to the same state.

    ``placed`` has users_id, transaction_id and state, each order once.  Runs are found within slices
    of ``SLICE_ORDERS`` ids first, then joined across slices, so no task holds all orders of a busy user.
    """
    single = placed.select("users_id", F.col("transaction_id").alias("from_order"), "state", F.lit(1).alias("orders"),
                           F.floor(F.col("transaction_id") / F.lit(SLICE_ORDERS)).alias("slice"))
    periods = _same_state_runs(_same_state_runs(single, ["users_id", "slice"]), ["users_id"])
    following = F.lead("from_order").over(Window.partitionBy("users_id").orderBy("from_order"))
    return periods.withColumn("to_order", following).select(
        "users_id", "from_order", "state", "to_order", F.col("to_order").isNull().alias("current"), "orders")


def load_address_history(spark: SparkSession, batch: DataFrame, database: str, folder: str) -> DataFrame:
    """Add a batch of orders to the table ``address_history`` in ``database``; returns the table.

    Orders seen so far are kept beside it, in groups of users.  Only groups with an order in the batch
    are worked out anew, so a late order finds its place and one loaded before changes nothing.
    """
    user_group = F.pmod(F.hash("users_id"), F.lit(USER_GROUPS))
    new = batch.select("users_id", "transaction_id", "state").dropDuplicates(["transaction_id"]).withColumn(
        "user_group", user_group)
    orders_seen = merge_into_table(spark, new, f"{database}.orders_seen", ["user_group", "transaction_id"],
                                   "user_group", f"{folder}/orders_seen")
    changed = orders_seen.join(F.broadcast(new.select("user_group").distinct()), "user_group", "left_semi")
    periods = address_periods(changed).withColumn("user_group", user_group)
    table, location = f"{database}.address_history", f"{folder}/address_history"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in periods.schema)
    external_table(spark, table, columns, location, "user_group")
    (periods.repartition("user_group").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("user_group").parquet(location))
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table).drop("user_group")


def user_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The states each user had orders sent to, as periods, after loading all orders of the shop."""
    database = job_database(spark, "user_address_history", data_dir)
    folder = job_folder(spark, "user_address_history", data_dir)
    return load_address_history(spark, orders(spark, data_dir), database, folder)



def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose user id matches no user."""
    o = orders(spark, data_dir).select("transaction_id", "users_id", "amount")
    u = users(spark, data_dir).select("uid")
    return salted_join(o, u, "users_id", "uid", "left_anti").select(
        "transaction_id", "users_id", "amount")


def item_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and amount per shipping state and item."""
    return orders(spark, data_dir).groupBy("state", "items").agg(
        F.count("*").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        exact_money_sum("amount").alias("amount"))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).

CUBED_ORDER_IDS_SQL = """WITH sq AS (
  SELECT transaction_id,
         (CAST(transaction_id AS HUGEINT) * transaction_id) % 18446744073709551616 AS s
  FROM shop_orders),
cu AS (SELECT transaction_id,
              ((s * transaction_id) % 18446744073709551616 + 18446744073709551616)
                % 18446744073709551616 AS u
       FROM sq)
SELECT transaction_id,
       CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END
            AS BIGINT) AS cubed
FROM cu"""

ORDERS_WITH_USERS_SQL = """SELECT o.transaction_id, o.quantity, o.users_id, o.amount, o.state,
       o.items, u.uid, u.login, u.email, u.user_state
FROM shop_orders o JOIN shop_users u ON o.users_id = u.uid"""

USERS_MISSING_EMAIL_SQL = """SELECT uid, login FROM shop_users WHERE email IS NULL"""

STATE_ORDER_TOTALS_SQL = """SELECT u.user_state, count(*) AS orders,
       CAST(sum(CAST(o.amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount,
       count(DISTINCT u.uid) AS buyers
FROM shop_orders o JOIN shop_users u ON o.users_id = u.uid GROUP BY u.user_state"""

TOP_SPENDING_USERS_SQL = """WITH per_user AS (
  SELECT u.uid, u.login, count(*) AS orders, sum(CAST(o.amount AS DECIMAL(18, 2))) AS total
  FROM shop_orders o JOIN shop_users u ON o.users_id = u.uid GROUP BY u.uid, u.login),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY total DESC, uid) AS INTEGER) AS rank,
                  uid, login, orders, CAST(total AS DOUBLE) AS total_amount FROM per_user)
SELECT rank, uid, login, orders, total_amount FROM ranked WHERE rank <= 10"""

ORPHAN_ORDERS_SQL = """SELECT transaction_id, users_id, amount FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.uid = o.users_id)"""

ITEM_COUNTS_BY_STATE_SQL = """SELECT state, items, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount
FROM shop_orders GROUP BY state, items"""

ITEMS_BOUGHT_TOGETHER_SQL = """WITH b AS (SELECT DISTINCT users_id, items FROM shop_orders
           WHERE users_id IS NOT NULL AND items IS NOT NULL),
n AS (SELECT items, count(*) AS n FROM b GROUP BY items),
p AS (SELECT x.items AS item_a, y.items AS item_b, count(*) AS buyers
      FROM b x JOIN b y ON x.users_id = y.users_id AND x.items < y.items GROUP BY ALL)
SELECT item_a, item_b, buyers, na.n AS buyers_a, nb.n AS buyers_b,
       CAST(buyers * (SELECT count(DISTINCT users_id) FROM shop_orders) AS DOUBLE)
       / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.items = item_a JOIN n nb ON nb.items = item_b"""

ADDRESS_HISTORY_SQL = """WITH steps AS (
  SELECT *, CASE WHEN state = lag(state) OVER (PARTITION BY users_id ORDER BY transaction_id) THEN 0 ELSE 1 END AS new
  FROM shop_orders),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY users_id ORDER BY transaction_id) AS period FROM steps),
periods AS (SELECT users_id, min(transaction_id) AS from_order, any_value(state) AS state, count(*) AS orders
            FROM numbered GROUP BY users_id, period),
closed AS (SELECT *, lead(from_order) OVER (PARTITION BY users_id ORDER BY from_order) AS to_order FROM periods)
SELECT users_id, from_order, state, to_order, to_order IS NULL AS current, orders FROM closed"""
