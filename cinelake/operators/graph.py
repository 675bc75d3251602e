"""The follow graph: popularity, mutual edges, suggestions, components and PageRank.

Iterative algorithms run as a short driver loop of DataFrame steps; each
step's result is checkpointed to the shared checkpoint folder so lineage
stays flat and a lost executor recomputes one step, not the whole history.
Only one or two numbers per iteration (a convergence measure) reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from cinelake.functions.blocks import join_in_blocks
from cinelake.functions.components import connected_components
from cinelake.operators.recommend import follow_edges
from cinelake.session import cut_lineage
from cinelake.tables import Tables

# Followed ids that one row of the ranking's edges holds.
EDGE_BLOCK = 10_000
# Two-step paths through one user from which suggestions count them per group of followers.
HUB_PATHS = 200_000


def most_followed_users(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` stored users with the most distinct followers (self-follows excluded)."""
    edges = t.user_follows.where(F.col("follower_id") != F.col("followed_id")).select(
        "follower_id", "followed_id").distinct()
    counts = edges.groupBy(F.col("followed_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n_followers"))
    users = t.users.select(F.col("id").alias("user_id"), "username")
    ranked = users.join(counts, "user_id", "left").select(
        "user_id", "username", F.coalesce("n_followers", F.lit(0)).cast("bigint").alias("n_followers"))
    order = [F.desc("n_followers"), F.asc("user_id")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "username", "n_followers")


def mutual_follows(t: Tables) -> DataFrame:
    """Unordered pairs of different users with edges both ways; ``since`` is the later edge time."""
    e = t.user_follows.where(F.col("follower_id") != F.col("followed_id"))
    a = e.where(F.col("follower_id") < F.col("followed_id")).select(
        F.col("follower_id").alias("user_a"), F.col("followed_id").alias("user_b"), F.col("followed_at").alias("t1"))
    b = e.where(F.col("follower_id") > F.col("followed_id")).select(
        F.col("followed_id").alias("user_a"), F.col("follower_id").alias("user_b"), F.col("followed_at").alias("t2"))
    pairs = a.join(b, ["user_a", "user_b"])
    since = F.when(F.col("t1").isNull() | F.col("t2").isNull(), F.lit(None)).otherwise(F.greatest("t1", "t2"))
    return pairs.groupBy("user_a", "user_b").agg(
        F.max(since).alias("since"), F.count_if(since.isNull()).alias("_nulls")).select(
        "user_a", "user_b", F.when(F.col("_nulls") > 0, F.lit(None)).otherwise(F.col("since")).alias("since"))


def follow_suggestions(t: Tables, k: int = 10) -> DataFrame:
    """Per user, the ``k`` users most followed by the people they follow, not yet followed.

    The two-step paths are counted with a partial aggregation on (user,
    candidate) right after the join.  Those through hubs, users with more
    than ``HUB_PATHS`` paths, aren't written out for every user: all who
    follow the same hubs get the same counts from them, so these are ranked
    once.  A user with ``x`` other candidates, follows and themselves on that
    list finds their best among its first ``k + x``.
    """
    e = follow_edges(t, self_follows=False)
    pair = ["user_id", "suggested_id"]
    known = e.select(F.col("follower_id").alias("user_id"), F.col("followed_id").alias("suggested_id"))
    count = lambda df, key, name: df.groupBy(F.col(key).alias("via")).agg(F.count(F.lit(1)).alias(name))
    # A hub has thousands of edges, so there are few enough of them for every task.
    hubs = F.broadcast(count(e, "followed_id", "n_in").join(count(e, "follower_id", "n_out"), "via")
                       .where(F.col("n_in") * F.col("n_out") > HUB_PATHS).select("via"))
    first = e.select(F.col("follower_id").alias("user_id"), F.col("followed_id").alias("via"))
    second = e.select(F.col("follower_id").alias("via"), F.col("followed_id").alias("suggested_id"))
    near = cut_lineage(join_in_blocks(first.join(hubs, "via", "left_anti"), second.join(hubs, "via", "left_anti"), "via", *pair)
                       .where(F.col("user_id") != F.col("suggested_id")).groupBy(*pair).agg(F.count(F.lit(1)).alias("score")))

    followers = first.join(hubs, "via", "left_semi").groupBy("user_id").agg(F.sort_array(F.collect_list("via")).alias("hubs"))
    groups = followers.groupBy("hubs").agg(F.min("user_id").alias("group_id"))
    members = cut_lineage(followers.join(groups, "hubs").select("user_id", "group_id"))
    through = join_in_blocks(groups.select("group_id", F.explode("hubs").alias("via")), second.join(hubs, "via", "left_semi"),
                             "via", "group_id", "suggested_id")
    best = Window.partitionBy("group_id").orderBy(F.desc("hub_score"), F.asc("suggested_id"))
    shared = cut_lineage(through.groupBy("group_id", "suggested_id").agg(F.count(F.lit(1)).alias("hub_score"))
                         .withColumn("pos", F.row_number().over(best)))

    both = near.join(members, "user_id", "left").join(shared.drop("pos"), ["group_id", "suggested_id"], "left").select(
        *pair, (F.col("score") + F.coalesce("hub_score", F.lit(0))).alias("score"), F.col("hub_score").isNotNull().alias("listed"))
    both = cut_lineage(both)
    own = both.where("listed").select(*pair).unionByName(known).groupBy("user_id").agg(F.count(F.lit(1)).alias("x"))
    lengths = shared.groupBy("group_id").agg(F.max("pos").alias("length"))
    wanted = members.join(own, "user_id").join(lengths, "group_id").select(
        "user_id", "group_id", F.explode(F.sequence(F.lit(1), F.least(F.lit(k + 1) + F.col("x"), "length").cast("int"))).alias("pos"))
    only_hubs = (wanted.join(shared, ["group_id", "pos"]).where(F.col("user_id") != F.col("suggested_id"))
                 .join(near, pair, "left_anti").select(*pair, F.col("hub_score").alias("score")))
    fresh = both.drop("listed").unionByName(only_hubs).join(known, pair, "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("suggested_id"))
    return (fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "suggested_id", "score"))


def follow_components(t: Tables) -> DataFrame:
    """Connected components of the undirected follow graph over stored users, named by their smallest id."""
    users = t.users.select(F.col("id").alias("user_id")).distinct()
    found = connected_components(follow_edges(t, self_follows=False), "follower_id", "followed_id")
    labels = cut_lineage(users.join(found.withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("user_id", "component_id", "component_size")


def follow_cores(t: Tables) -> DataFrame:
    """Each stored user's core number in the undirected follow graph; 0 without neighbours.

    A user of core ``k`` has ``k`` neighbours whose core is ``k`` or more.
    Everyone starts with their number of neighbours and keeps the largest
    number for which that holds among the neighbours' present ones.  The
    numbers only fall, and once none does, they are the cores.  Neighbours
    are counted by number before they meet, so popular users stay small.
    The edges stay in their partitions; only numbers move in each round.
    """
    e = follow_edges(t, self_follows=False)
    edges = e.select(F.col("follower_id").alias("user_id"), F.col("followed_id").alias("other")).unionByName(
        e.select(F.col("followed_id").alias("user_id"), F.col("follower_id").alias("other")))
    parts = int(t.users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.distinct().repartition(parts, "other").sortWithinPartitions("other").persist(StorageLevel.DISK_ONLY)
    as_high = F.sum("n").over(Window.partitionBy("user_id").orderBy(F.desc("_theirs")))
    try:
        cores = cut_lineage(edges.groupBy(F.col("other").alias("user_id")).agg(F.count(F.lit(1)).alias("core")))
        while True:
            theirs = edges.join(cores.select(F.col("user_id").alias("other"), F.col("core").alias("_theirs")), "other")
            counted = theirs.groupBy("user_id", "_theirs").agg(F.count(F.lit(1)).alias("n"))
            held = counted.withColumn("_held", F.least("_theirs", as_high)).groupBy("user_id").agg(F.max("_held").alias("_held"))
            new = cut_lineage(cores.join(held, "user_id").select("user_id", F.least("core", "_held").alias("core"),
                                                                 (F.col("_held") < F.col("core")).alias("fell")))
            cores = new.select("user_id", "core")
            if new.where("fell").isEmpty():
                break
    finally:
        edges.unpersist()
    users = t.users.select(F.col("id").alias("user_id")).distinct()
    return users.join(cores, "user_id", "left").select("user_id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))


def follow_influence_rank(t: Tables, damping: float = 0.85, max_error: float = 5e-5,
                          max_iterations: int = 500, check_every: int = 10) -> DataFrame:
    """PageRank of stored users over distinct follow edges, self-follows excluded.

    The rank held by users without outgoing edges is spread evenly over all
    users, so ranks sum to one.  That only scales all ranks alike, so the
    loop computes ``x = 1 + damping * inflow(x)``, in which nothing global
    appears, and the end divides by the sum.  The state is what each
    followed user receives; everyone else has ``x = 1``.

    Each user's followed ids lie in blocks of bounded size, in the partition
    of the user's state, so an iteration shuffles one partial sum per task
    and followed user, and the edges never move.  Every ``check_every``
    iterations, the last two states are written out and the largest relative
    change reaches the driver.  The error left is about ``damping / (1 -
    damping)`` times that change.  Raises if it stays above ``max_error``.
    """
    tolerance = max_error * (1.0 - damping) / damping
    spark = t.users.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = follow_edges(t, self_follows=False)
    out = e.groupBy(F.col("follower_id").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    block = F.pmod(F.xxhash64("followed_id"), F.ceil(F.col("degree") / EDGE_BLOCK))
    blocks = (e.withColumnRenamed("follower_id", "node").join(out, "node").groupBy("node", "degree", block.alias("_block"))
              .agg(F.collect_list("followed_id").alias("to")).select("node", "degree", "to"))
    edges = blocks.repartition(parts, "node").persist(StorageLevel.DISK_ONLY)
    users = t.users.select(F.col("id").alias("node")).distinct()
    received = lambda: 1.0 + damping * F.coalesce("inflow", F.lit(0.0))
    state = spark.createDataFrame([], "node bigint, inflow double")
    try:
        for i in range(1, max_iterations + 1):
            new = (edges.join(state, "node", "left").select(F.explode("to").alias("node"), (received() / F.col("degree")).alias("share"))
                   .groupBy("node").agg(F.sum("share").alias("inflow")))
            if i % check_every in (0, check_every - 1):
                new = cut_lineage(new)
            if i % check_every == 0:
                change = F.abs(F.col("inflow") - F.coalesce("old", F.lit(0.0))) * damping / received()
                worst = new.join(state.withColumnRenamed("inflow", "old"), "node", "left").agg(F.max(change)).first()[0]
                if worst is None or worst < tolerance:
                    ranks = users.join(new, "node", "left").select(F.col("node").alias("user_id"), received().alias("rank"))
                    total = ranks.agg(F.sum("rank")).first()[0] or 1.0
                    return ranks.withColumn("rank", F.col("rank") / F.lit(total))
            state = new
    finally:
        edges.unpersist()
    raise RuntimeError(f"ranks did not settle in {max_iterations} iterations")


MOST_FOLLOWED_USERS_SQL = """
WITH c AS (SELECT followed_id, count(*) AS n FROM (SELECT DISTINCT follower_id, followed_id FROM user_follows
           WHERE follower_id <> followed_id) GROUP BY followed_id)
SELECT CAST(row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, u.id) AS INTEGER) AS rank, u.id AS user_id,
       u.username, coalesce(c.n, 0) AS n_followers
FROM users u LEFT JOIN c ON c.followed_id = u.id ORDER BY rank LIMIT {k}
"""

MUTUAL_FOLLOWS_SQL = """
SELECT a.follower_id AS user_a, a.followed_id AS user_b,
       CASE WHEN a.followed_at IS NULL OR b.followed_at IS NULL THEN NULL
            ELSE greatest(a.followed_at, b.followed_at) END AS since
FROM user_follows a JOIN user_follows b ON a.follower_id = b.followed_id AND a.followed_id = b.follower_id
WHERE a.follower_id < a.followed_id
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT follower_id, followed_id FROM user_follows WHERE follower_id <> followed_id
           AND follower_id IN (SELECT id FROM users) AND followed_id IN (SELECT id FROM users)),
s AS (SELECT a.follower_id AS user_id, b.followed_id AS suggested_id, count(DISTINCT a.followed_id) AS score
      FROM e a JOIN e b ON b.follower_id = a.followed_id
      WHERE b.followed_id <> a.follower_id
        AND NOT EXISTS (SELECT 1 FROM e x WHERE x.follower_id = a.follower_id AND x.followed_id = b.followed_id)
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, suggested_id) AS rk FROM s)
SELECT user_id, CAST(rk AS INTEGER) AS rank, suggested_id, score FROM r WHERE rk <= {k}
"""
