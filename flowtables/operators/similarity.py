"""Near-duplicate clustering of short texts by Jaccard similarity of token sets.

Two texts are near copies when |A∩B| / |A∪B| >= t (t = num/den). Clusters are
the connected components of the near-copy graph.

Candidates come from *deletion signatures*: if J(A,B) >= t then S = A∩B is
reachable from A by deleting at most d(|A|) = |A| - ceil(t·|A|) tokens, and
likewise from B. Every set emits its subsets with up to d deletions; near
copies meet in the group of their intersection S. Inside a group each member
has extras X = A \\ S, and two members are near copies whenever
den·|S| >= num·(|S| + |X_A| + |X_B|): shared extras only raise the
similarity. The bound depends on the extras' sizes alone, so each group links
its members to one hub (least extras, then least id) instead of pairing them:
any pair within the bound has both members within it of the hub too. No group
ever emits its pairs.

Long sets, which would emit too many signatures, are matched among themselves
(a long set can only be near another long one). Their tokens are dealt into
parts, so few that two near sets differ in at most one token in some part, and
then agree on that part without one of its quarters. What is left of a part is
the key of a list. In each list all members are first compared with one of
them; only pairs that this leaves in different groups are compared in turn.
Compared pairs are never stored, only those found near.

Tokens and signatures are compared by 64-bit and 128-bit hashes.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.operators.keyed import broadcast_if_small
from flowtables.session import new_run_folder


def token_sets(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, tokens, n)``: distinct lower-cased words split at white-space runs."""
    text = F.regexp_replace(F.lower(F.col(text_col)), r"(?U)^\s+|\s+$", "")
    toks = F.array_sort(F.array_distinct(F.filter(F.split(text, r"(?U)\s+"), lambda t: t != "")))
    return (df.select(F.col(id_col).alias("id"), toks.alias("tokens"))
            .withColumn("n", F.size("tokens")))


def _max_deletions(n: int, num: int, den: int) -> int:
    return n - (num * n + den - 1) // den


def _deletion_table(spark: SparkSession, sizes: list[int], num: int, den: int) -> DataFrame:
    """Rows ``(n, del)``: every index set of at most d(n) positions of an n-set."""
    rows = [(n, list(c)) for n in sizes for k in range(_max_deletions(n, num, den) + 1)
            for c in combinations(range(n), k)]
    return spark.createDataFrame(rows, "n int, del array<int>")


def _near(a: str, b: str, num: int, den: int) -> F.Column:
    """Whether two sets with ``n``, ``hashes`` and ``parity`` are near; the parities alone settle most pairs."""
    a_n, b_n = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity")))
    inter = F.size(F.array_intersect(f"{a}.hashes", f"{b}.hashes"))
    return ((F.lit(den + num) * apart <= F.lit(den - num) * (a_n + b_n))
            & (F.lit(den) * inter >= F.lit(num) * (a_n + b_n - inter)))


def _short_edges(sets: DataFrame, num: int, den: int, spark: SparkSession) -> DataFrame:
    sizes = [r.n for r in sets.select("n").distinct().collect()]
    dels = broadcast_if_small(_deletion_table(spark, sizes, num, den))
    left = F.filter("hashes", lambda t, i: ~F.array_contains(F.col("del"), i))
    # The largest total of extras a near pair may have inside the group of S.
    allowed = F.floor((F.col("n") - F.size("del")) * F.lit(den - num) / F.lit(num))
    sig = (sets.join(dels, "n").withColumns({"x": F.size("del"), "m": allowed}).where(F.col("x") <= F.col("m"))
           .select("rep", "x", "m", F.struct(F.xxhash64(left), F.xxhash64(F.lit(1), left)).alias("sig")))
    hubs = sig.groupBy("sig").agg(F.min(F.struct("x", "rep")).alias("hub"))
    linked = sig.join(hubs, "sig")
    # x + hub.x <= m proves a near copy; the hub has the fewest extras, so
    # both members of any pair within the bound are linked to it.
    near_hub = (F.col("x") + F.col("hub.x") <= F.col("m")) & (F.col("rep") != F.col("hub.rep"))
    return linked.where(near_hub).select(F.col("rep").alias("a"), F.col("hub.rep").alias("b"))


def _part_keys(sets: DataFrame, least: int, most: int, num: int, den: int) -> DataFrame:
    """``(rep, key)``: the lists of each set, whose ``hashes`` are in one order for all; two near sets share one.

    Sizes from ``least`` to ``most`` fall into bands as wide as the threshold
    allows near sets to differ. Near sets lie in one band or in neighbouring
    ones and meet in the lower band, where they differ in at most ``apart``
    tokens, so one of ``apart // 2 + 1`` parts holds at most one of those.
    """
    lows = [least]
    while lows[-1] <= most:
        lows.append(lows[-1] * den // num + 1)
    lows.append(lows[-1] * den // num + 1)
    bands = [(low, above, (top - 1) * (den - num) // num // 2 + 1) for low, top, above in zip(lows, lows[1:], lows[2:])]
    bands = F.broadcast(sets.sparkSession.createDataFrame(bands, "low int, above int, parts int"))
    rest = lambda i: F.filter("hashes", lambda t: (F.pmod(t, F.col("parts")) == F.floor(i / 4))
                              & (F.shiftrightunsigned(t, 62) != i % 4))
    keys = F.transform(F.sequence(F.lit(0), F.col("parts") * 4 - 1), lambda i: F.xxhash64("low", i, rest(i)))
    return (sets.join(bands, (F.col("n") >= F.col("low")) & (F.col("n") < F.col("above")))
            .select("rep", F.explode(keys).alias("key")))


def _long_edges(sets: DataFrame, num: int, den: int, spark: SparkSession) -> DataFrame:
    """Links that connect all near sets among long ones."""
    sizes = sets.agg(F.min("n"), F.max("n")).first()
    if sizes[0] is None:
        return spark.createDataFrame([], sets.select(F.col("rep").alias("a"), F.col("rep").alias("b")).schema)
    parity = F.aggregate("hashes", F.lit(0).cast("bigint"), lambda bits, t: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(t, F.lit(64)).cast("int"))))
    sets = sets.select("rep", F.struct("n", "hashes", parity.alias("parity")).alias("set"))
    lists = _part_keys(sets.select("rep", "set.*"), *sizes, num, den)
    hubs = lists.groupBy("key").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub < last")
    lists = _materialize(lists.join(hubs.select("key", "hub"), "key"), new_run_folder(spark, "long_lists"))

    hub_sets = sets.select(F.col("rep").alias("hub"), F.col("set").alias("hub_set"))
    first = (lists.select("rep", "hub").where("rep <> hub").distinct().join(sets, "rep").join(hub_sets, "hub")
             .where(_near("set", "hub_set", num, den)).select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    first = _materialize(first, new_run_folder(spark, "long_edges"))
    groups = connected_components(lists.select(F.col("rep").alias("node")).distinct(), first)

    # A pair that shares several lists is compared in each, as storing pairs would take more than that.
    members = lists.select("key", "rep").join(groups, F.col("rep") == F.col("node")).select("key", "rep", "label")
    mixed = members.groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("key")
    members = _materialize(members.join(mixed, "key").join(sets, "rep"), new_run_folder(spark, "long_members"))
    x, y = (members.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("rep", "label", "set")]) for side in "xy")
    found = x.join(y, "key").where((F.col("label_x") < F.col("label_y")) & _near("set_x", "set_y", num, den))
    return first.unionByName(found.select(F.col("rep_x").alias("a"), F.col("rep_y").alias("b")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, label)`` with label = least node of its component.

    Alternates the large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) until the edge set stops
    changing; the graph then is one star per component around its least
    node, after a number of rounds logarithmic in the component size. Each
    step is one aggregate and one join. Every round's edges are written as a
    table under the scratch root and read back, which cuts lineage and gives
    the planner real sizes; earlier rounds are removed once superseded.
    """
    spark = nodes.sparkSession
    run = new_run_folder(spark, "components")
    und = edges.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()
    cur = _materialize(und, f"{run}/edges-0")
    digest = _digest(cur)
    for k in range(1, max_rounds + 1):
        nxt = _materialize(_small_star(_large_star(cur)), f"{run}/edges-{k}")
        _remove(spark, f"{run}/edges-{k - 1}")
        nxt_digest = _digest(nxt)
        cur, changed, digest = nxt, nxt_digest != digest, nxt_digest
        if not changed:
            break
    else:
        raise RuntimeError(f"components are still growing after {max_rounds} rounds")
    star = cur.groupBy("v").agg(F.min("u").alias("label"))
    return (nodes.join(star, nodes["node"] == star["v"], "left")
            .select("node", F.coalesce(F.least("label", "node"), F.col("node")).alias("label")))


def _digest(e: DataFrame) -> tuple:
    """Order-independent fingerprint of a distinct edge set (count, hash sums)."""
    row = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                F.sum(F.hash("u", "v").cast("bigint"))).first()
    return tuple(row)


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of x to the least node of x's neighbourhood."""
    d = _both_ways(e)
    m = d.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    out = d.join(m, "x").where(F.col("y") > F.col("x")).select(F.col("y").alias("a"), F.col("m").alias("b"))
    return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link x and its smaller neighbours to the least of them."""
    d = _both_ways(e).where(F.col("y") <= F.col("x"))
    m = d.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    j = d.join(m, "x")
    out = j.select(F.col("y").alias("a"), F.col("m").alias("b")).unionByName(
        j.select(F.col("x").alias("a"), F.col("m").alias("b")))
    return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def near_duplicate_clusters(df: DataFrame, id_col: str, text_col: str, num: int = 4, den: int = 5,
                            long_from: int = 15, short_to: int = 18) -> DataFrame:
    """``(id, cluster_id, cluster_size)`` for every row in a cluster of 2 or more."""
    spark = df.sparkSession
    ts = token_sets(df, id_col, text_col).where(F.col("n") > 0)
    sets = ts.groupBy("tokens").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("members"),
                                    F.first("n").alias("n"))
    sets = sets.withColumn("hashes", F.transform("tokens", lambda t: F.xxhash64(t)))
    sets = _materialize(sets, new_run_folder(spark, "token_sets"))
    edges = _short_edges(sets.where(F.col("n") <= short_to), num, den, spark)
    edges = edges.unionByName(_long_edges(sets.where(F.col("n") >= long_from), num, den, spark))
    edges = _materialize(edges, new_run_folder(spark, "near_copy_edges"))
    linked = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node")))
    labels = connected_components(linked.distinct(), edges)
    comp = (sets.join(labels, sets["rep"] == labels["node"], "left")
            .select("tokens", F.coalesce("label", "rep").alias("cluster_id"), "members"))
    sizes = comp.groupBy("cluster_id").agg(F.sum("members").alias("cluster_size"))
    clustered = comp.join(sizes, "cluster_id").where(F.col("cluster_size") >= 2)
    return (ts.join(clustered, "tokens")
            .select(F.col("id").alias(id_col), "cluster_id", F.col("cluster_size").cast("bigint")))
