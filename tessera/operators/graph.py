"""Property-graph operators over ``nodes(node_id, label, key)`` and typed ``edges``.

A user is a node labelled ``User``, a photo one labelled ``Photo``.  Patterns
are expressed as joins, one per hop; seeds are a DataFrame, so one job serves
one user or all of them.  Counts are aggregated before they meet a join
wherever the pattern allows it, because a popular account otherwise fans a
single key out to a large share of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import assign_keys, checkpointed, discard, max_or, running_totals
from tessera.operators.components import connected_components

EDGE_TYPES = ("POSTED", "LIKED", "COMMENTED", "FOLLOWS")
PHOTO_EDGES = ("POSTED", "LIKED", "COMMENTED")
EDGES_PER_TASK = 2_000_000


def users(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("label") == "User")


def photos(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("label") == "Photo")


def ids(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("node_id").alias(name))


def typed(edges: DataFrame, rel: str) -> DataFrame:
    return edges.where(F.col("rel_type") == rel)


def seeds_by_key(nodes: DataFrame, key: str) -> DataFrame:
    """All users whose key equals ``key`` exactly (several users may share a name)."""
    return users(nodes).where(F.col("key") == F.lit(key)).select(F.col("node_id").alias("seed"))


def user_follows(edges: DataFrame, nodes: DataFrame, distinct: bool = True, drop_self: bool = False) -> DataFrame:
    """FOLLOWS edges between two users as ``(src, dst)``."""
    u = users(nodes)
    f = (typed(edges, "FOLLOWS").select("src", "dst")
         .join(ids(u, "src"), "src", "left_semi").join(ids(u, "dst"), "dst", "left_semi"))
    if drop_self:
        f = f.where(F.col("src") != F.col("dst"))
    return f.distinct() if distinct else f


def neighbours(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Undirected user adjacency ``(u, v)``, both directions, without self-loops or repeats."""
    f = user_follows(edges, nodes, distinct=False, drop_self=True)
    both = f.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        f.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    return both.distinct()


# ---------------------------------------------------------------- loading and upkeep

def edge_status(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each edge's load status: unknown_type, missing_endpoint, wrong_label or kept."""
    labels = nodes.select("node_id", "label")
    s = labels.select(F.col("node_id").alias("src"), F.col("label").alias("_sl"))
    d = labels.select(F.col("node_id").alias("dst"), F.col("label").alias("_dl"))
    j = edges.join(s, "src", "left").join(d, "dst", "left")
    right_labels = (F.col("_sl") == "User") & F.when(F.col("rel_type") == "FOLLOWS", F.col("_dl") == "User").otherwise(
        F.col("_dl") == "Photo")
    status = (F.when(~F.coalesce(F.col("rel_type").isin(*EDGE_TYPES), F.lit(False)), F.lit("unknown_type"))
              .when(F.col("_sl").isNull() | F.col("_dl").isNull(), F.lit("missing_endpoint"))
              .when(~right_labels, F.lit("wrong_label"))
              .otherwise(F.lit("kept")))
    return j.withColumn("status", status).drop("_sl", "_dl")


def missing_follow_targets(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Placeholder user nodes for FOLLOWS targets that are no node."""
    targets = typed(edges, "FOLLOWS").select(F.col("dst").alias("node_id")).distinct()
    missing = targets.join(nodes.select("node_id"), "node_id", "left_anti")
    return missing.select("node_id", F.lit("User").alias("label"), F.lit(None).cast("string").alias("key"))


def create_nodes(requests: DataFrame, nodes: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """A new node with a fresh ``node_id`` for every row of ``requests(label, key)``; unknown labels are ignored.

    Further columns of ``requests`` are kept.  With ``edges`` given, no new id
    is one that an edge already points to, so dangling edges stay dangling.
    """
    wanted = requests.where(F.col("label").isin("User", "Photo"))
    last = max([max_or(nodes, "node_id"), *([max_or(edges, "src"), max_or(edges, "dst")] if edges is not None else [])])
    return assign_keys(wanted, requests.columns, "node_id", start=last).select(
        "node_id", *requests.columns, F.current_timestamp().cast("timestamp_ntz").alias("created_at"))


def requested_edges(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """The edges that requests by key add: ``src``, ``dst``, ``rel_type``, ``text``, their number ``edges``, and ``first``.

    ``requests`` has ``key`` (of the source user), ``target_key``, ``rel_type``
    and ``text``.  Each request links every user with the key to every user
    (FOLLOWS) or photo (other types) with the target key; repeated requests
    add parallel edges, and only comments keep a text.

    Shared keys make many more edges than there are requests.  So all counting
    and numbering is done on the distinct requests, and the nodes of a key are
    joined last: no row is shuffled or stored per edge.  ``first`` is how many
    edges come before those of the row.
    """
    text = F.when(F.col("rel_type") == "COMMENTED", F.col("text"))
    target = F.when(F.col("rel_type") == "FOLLOWS", "User").otherwise("Photo")
    request, to = ["key", "target_key", "rel_type", "text"], ["target_label", "target_key"]
    counted = (requests.where(F.col("rel_type").isin(*EDGE_TYPES) & F.col("key").isNotNull() & F.col("target_key").isNotNull())
               .groupBy("key", "target_key", "rel_type", text.alias("text")).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("target_label", target))
    place = lambda keys, node: (F.row_number().over(Window.partitionBy(*keys).orderBy(node)) - 1).cast("long")
    sources = users(nodes).where(F.col("key").isNotNull()).select(F.col("node_id").alias("src"), "key")
    targets = nodes.where(F.col("key").isNotNull()).select(
        F.col("node_id").alias("dst"), F.col("label").alias("target_label"), F.col("key").alias("target_key"))
    sized = (counted.join(sources.groupBy("key").agg(F.count(F.lit(1)).alias("_sources")), "key")
             .join(targets.groupBy(*to).agg(F.count(F.lit(1)).alias("_targets")), to)
             .withColumn("_edges", F.col("_n") * F.col("_sources") * F.col("_targets")))
    placed = checkpointed(running_totals(sized, request, "_edges", "_before"))

    # Few requests can make many edges, so the tasks of the last join follow from the edges.
    tasks = (placed.agg(F.sum("_edges")).first()[0] or 0) // EDGES_PER_TASK + 1
    found = placed.join(targets.withColumn("_target", place(to, "dst")), to).repartition(tasks, "key")
    first = F.col("_before") + (F.col("_source") * F.col("_targets") + F.col("_target")) * F.col("_n")
    return (found.join(sources.withColumn("_source", place(["key"], "src")).repartition(tasks, "key"), "key")
            .select("src", "dst", "rel_type", "text", F.col("_n").alias("edges"), first.alias("first")))


def materialise_edges(wanted: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per edge of ``requested_edges``, with ``edge_id`` values above those of ``edges``."""
    last = F.lit(max_or(edges, "edge_id")).cast("long") + F.col("first")
    return wanted.select(F.explode(F.sequence(last + 1, last + F.col("edges"))).alias("edge_id"), "src", "dst", "rel_type", "text",
                         F.current_timestamp().cast("timestamp_ntz").alias("created_at"))


def set_comment_text(edges: DataFrame, nodes: DataFrame, user_key: str, filename: str, text: str) -> DataFrame:
    """Every COMMENTED edge from a user keyed ``user_key`` to a photo keyed ``filename`` gets ``text``."""
    seeds = seeds_by_key(nodes, user_key).select(F.col("seed").alias("src"))
    targets = photos(nodes).where(F.col("key") == F.lit(filename)).select(F.col("node_id").alias("dst"))
    hits = (typed(edges, "COMMENTED").select("edge_id", "src", "dst").join(seeds, "src", "left_semi")
            .join(targets, "dst", "left_semi").select("edge_id", F.lit(True).alias("_hit")))
    return (edges.join(hits, "edge_id", "left")
            .withColumn("text", F.when(F.col("_hit"), F.lit(text)).otherwise(F.col("text"))).drop("_hit")
            .select(edges.columns))


def delete_follows(edges: DataFrame, nodes: DataFrame, user_key: str) -> DataFrame:
    """Edges without the FOLLOWS edges made by users keyed ``user_key``."""
    seeds = seeds_by_key(nodes, user_key).select(F.col("seed").alias("src"), F.lit("FOLLOWS").alias("rel_type"))
    return edges.join(seeds, ["src", "rel_type"], "left_anti").select(edges.columns)


# ---------------------------------------------------------------- patterns

def followed_photos(edges: DataFrame, nodes: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Paths seed -FOLLOWS-> followed -POSTED-> photo, one row per path (parallel edges repeat)."""
    f = user_follows(edges, nodes, distinct=False).select(F.col("src").alias("seed"), F.col("dst").alias("followed"))
    if seeds is not None:
        f = f.join(seeds, "seed", "left_semi")
    p = photos(nodes).select(F.col("node_id").alias("photo"), F.col("key").alias("filename"))
    posted = (typed(edges, "POSTED").select(F.col("src").alias("followed"), F.col("dst").alias("photo"))
              .join(p, "photo"))
    return f.join(posted, "followed").select("seed", "followed", "photo", "filename")


def likes_per_photo(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """LIKED edges into each photo from any node, parallel edges each counted."""
    liked = typed(edges, "LIKED").select("src", "dst").join(ids(nodes, "src"), "src", "left_semi")
    counts = liked.groupBy("dst").agg(F.count(F.lit(1)).alias("likes"))
    return counts.join(ids(photos(nodes), "dst"), "dst", "left_semi").select(F.col("dst").alias("photo"), "likes")


def likes_received(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per user: likes on the photos it posted, counted per path (likes are edges, not people)."""
    per_photo = likes_per_photo(edges, nodes)
    posted = (typed(edges, "POSTED").select(F.col("src").alias("user_id"), F.col("dst").alias("photo"))
              .join(ids(users(nodes), "user_id"), "user_id", "left_semi"))
    sums = posted.join(per_photo, "photo").groupBy("user_id").agg(F.sum("likes").cast("long").alias("likes"))
    return (ids(users(nodes), "user_id").join(sums, "user_id", "left")
            .select("user_id", F.coalesce(F.col("likes"), F.lit(0)).cast("long").alias("likes")))


def _followed_by_seeds(edges: DataFrame, nodes: DataFrame, seeds: DataFrame) -> DataFrame:
    return (user_follows(edges, nodes).withColumnRenamed("src", "seed").join(seeds, "seed", "left_semi")
            .select("seed", F.col("dst").alias("m")))


def co_followers(edges: DataFrame, nodes: DataFrame, seeds: DataFrame) -> DataFrame:
    """Distinct (seed, c): users c, not the seed, who follow an account the seed follows."""
    f = user_follows(edges, nodes)
    via = _followed_by_seeds(edges, nodes, seeds)
    return (via.join(f.select(F.col("dst").alias("m"), F.col("src").alias("c")), "m")
            .where(F.col("c") != F.col("seed")).select("seed", "c").distinct())


def _exclude_followed(cands: DataFrame, edges: DataFrame, nodes: DataFrame, seeds: DataFrame, col: str) -> DataFrame:
    already = _followed_by_seeds(edges, nodes, seeds).select("seed", F.col("m").alias(col))
    return cands.join(already, ["seed", col], "left_anti")


def _named(df: DataFrame, nodes: DataFrame, col: str) -> DataFrame:
    names = users(nodes).select(F.col("node_id").alias(col), F.col("key").alias("recommended_name"))
    return df.join(names, col).select("seed", F.col(col).alias("recommended"), "recommended_name")


def recommend_co_followers(edges: DataFrame, nodes: DataFrame, seeds: DataFrame) -> DataFrame:
    """People who follow the accounts the seed follows, minus those the seed already follows."""
    c = co_followers(edges, nodes, seeds)
    return _named(_exclude_followed(c, edges, nodes, seeds, "c"), nodes, "c")


def ranked_co_follower_recs(edges: DataFrame, nodes: DataFrame, seeds: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` co-follower recommendations per seed sharing most followed accounts, ties to the smaller id.

    Shared accounts are counted per (seed, candidate) by an aggregate; the
    ranking keeps ``k`` rows per seed, which Spark applies within each map
    partition before the window's shuffle, so a seed with a huge candidate
    list still moves only ``k`` rows per partition.
    """
    f = user_follows(edges, nodes)
    via = _followed_by_seeds(edges, nodes, seeds)
    shared = (via.join(f.select(F.col("dst").alias("m"), F.col("src").alias("c")), "m")
              .where(F.col("c") != F.col("seed")).groupBy("seed", "c").agg(F.count(F.lit(1)).alias("shared")))
    cands = _exclude_followed(shared, edges, nodes, seeds, "c")
    w = Window.partitionBy("seed").orderBy(F.col("shared").desc(), F.col("c").asc())
    top = cands.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = users(nodes).select(F.col("node_id").alias("c"), F.col("key").alias("recommended_name"))
    return top.join(names, "c").select("seed", "rank", F.col("c").alias("recommended"), "recommended_name", "shared")


def recommend_via_peers(edges: DataFrame, nodes: DataFrame, seeds: DataFrame) -> DataFrame:
    """Accounts followed by the seed's co-followers, minus the seed and those it already follows.

    The (seed, peer) pairs are made distinct before the third hop, so a peer
    reached through many shared accounts is expanded once.
    """
    peers = checkpointed(co_followers(edges, nodes, seeds))
    f = user_follows(edges, nodes).select(F.col("src").alias("c"), F.col("dst").alias("r"))
    cands = peers.join(f, "c").where(F.col("r") != F.col("seed")).select("seed", "r").distinct()
    return _named(_exclude_followed(cands, edges, nodes, seeds, "r"), nodes, "r")


def reach_within_hops(edges: DataFrame, nodes: DataFrame, seeds: DataFrame, max_hops: int = 3) -> DataFrame:
    """(seed, user_id, hops): users reachable by 1 to ``max_hops`` follow steps, with the fewest steps.

    A breadth-first search: each hop expands only the users first reached in
    the previous hop, and reached pairs are removed before the next hop.
    """
    f = user_follows(edges, nodes, drop_self=True)
    step = f.select(F.col("src").alias("user_id"), F.col("dst").alias("next"))
    frontier = seeds.select("seed", F.col("seed").alias("user_id"))
    seen = frontier.withColumn("hops", F.lit(0))
    for h in range(1, max_hops + 1):
        reached = frontier.join(step, "user_id").select("seed", F.col("next").alias("user_id")).distinct()
        new = checkpointed(reached.join(seen.select("seed", "user_id"), ["seed", "user_id"], "left_anti"))
        seen = checkpointed(seen.unionByName(new.withColumn("hops", F.lit(h))))
        frontier = new
    return seen.where(F.col("hops") > 0).select("seed", "user_id", F.col("hops").cast("int"))


# ---------------------------------------------------------------- whole-graph analytics

def activity_summary(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per user: posts, likes and comments given, likes received, distinct following and followers."""
    u = users(nodes)
    p_ids = ids(photos(nodes), "dst")
    to_photos = (edges.where(F.col("rel_type").isin(*PHOTO_EDGES)).select("src", "dst", "rel_type")
                 .join(p_ids, "dst", "left_semi")
                 .groupBy(F.col("src").alias("user_id"))
                 .agg(F.count_if(F.col("rel_type") == "POSTED").alias("posts"),
                      F.count_if(F.col("rel_type") == "LIKED").alias("likes_given"),
                      F.count_if(F.col("rel_type") == "COMMENTED").alias("comments_given")))
    f = user_follows(edges, nodes)
    following = f.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("following"))
    followers = f.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    base = ids(u, "user_id")
    out = (base.join(to_photos, "user_id", "left").join(likes_received(edges, nodes).withColumnRenamed("likes", "likes_received"), "user_id", "left")
           .join(following, "user_id", "left").join(followers, "user_id", "left"))
    cols = ["posts", "likes_given", "comments_given", "likes_received", "following", "followers"]
    return out.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def integrity_counts(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per structural rule with the number of offending rows."""
    status = edge_status(edges, nodes)
    per_status = status.agg(
        F.count_if(F.col("status") == "unknown_type").alias("unknown_type"),
        F.count_if(F.col("status") == "missing_endpoint").alias("missing_endpoint"),
        F.count_if(F.col("status") == "wrong_label").alias("wrong_label"),
        F.count_if((F.col("rel_type") == "FOLLOWS") & (F.col("src") == F.col("dst"))).alias("self_follow"),
    )
    parallel = (edges.groupBy("src", "dst", "rel_type").agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("parallel_edge")))
    node_rules = nodes.agg(F.count_if(F.col("key").isNull()).alias("null_key"))
    shared = (users(nodes).where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
              .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("shared_user_key")))
    posters = (typed(edges, "POSTED").groupBy(F.col("dst").alias("node_id"))
               .agg(F.countDistinct("src").alias("_posters")))
    per_photo = photos(nodes).select("node_id").join(posters, "node_id", "left").agg(
        F.count_if(F.col("_posters").isNull()).alias("orphan_photo"),
        F.count_if(F.col("_posters") >= 2).alias("multi_poster"))
    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in names])))

    return (rows(per_status, ["unknown_type", "missing_endpoint", "wrong_label", "self_follow"])
            .unionByName(rows(parallel, ["parallel_edge"]))
            .unionByName(rows(node_rules, ["null_key"]))
            .unionByName(rows(shared, ["shared_user_key"]))
            .unionByName(rows(per_photo, ["orphan_photo", "multi_poster"])))


def mutual_pairs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs a < b of users following each other, from one aggregate over normalised pairs."""
    f = user_follows(edges, nodes, drop_self=True)
    norm = f.select(F.least("src", "dst").alias("user_a"), F.greatest("src", "dst").alias("user_b"),
                    (F.col("src") < F.col("dst")).alias("_fwd"))
    return (norm.groupBy("user_a", "user_b").agg(F.max(F.col("_fwd").cast("int")).alias("_f"),
                                                 F.min(F.col("_fwd").cast("int")).alias("_b"))
            .where((F.col("_f") == 1) & (F.col("_b") == 0)).select("user_a", "user_b"))


def triangle_counts(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per user: closed triangles among its neighbours.

    Each undirected edge is oriented from the endpoint of lower degree to the
    one of higher degree (ties by id).  A vertex's out-degree is then at most
    about the square root of twice the edge count, so the wedges it opens stay
    bounded even for the most followed account, and every triangle is found
    exactly once, from its lowest-ranked vertex.
    """
    nb = checkpointed(neighbours(edges, nodes))
    deg = nb.groupBy("u").agg(F.count(F.lit(1)).alias("d"))
    ranked = nb.join(deg, "u").join(deg.select(F.col("u").alias("v"), F.col("d").alias("dv")), "v")
    lower = (F.col("d") < F.col("dv")) | ((F.col("d") == F.col("dv")) & (F.col("u") < F.col("v")))
    out = checkpointed(ranked.where(lower).select(F.col("u").alias("a"), F.col("v").alias("b")))
    wedges = (out.join(out.select(F.col("a"), F.col("b").alias("c")), "a").where(F.col("b") != F.col("c"))
              .select("a", "b", "c"))
    closed = wedges.join(out.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"])
    per_vertex = (closed.select(F.explode(F.array("a", "b", "c")).alias("user_id"))
                  .groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles")))
    return (ids(users(nodes), "user_id").join(per_vertex, "user_id", "left")
            .select("user_id", F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles")))


def incoming_shares(follows: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rank that each user ``v`` gets from its followers: ``in``, summed over ``follows(u, v, w)``.

    The ranks are merged with the follows and never broadcast: a broadcast goes
    through the driver, and a ranking has a hundred rounds of them.
    """
    return (follows.join(ranks.select(F.col("v").alias("u"), "r").hint("merge"), "u")
            .groupBy("v").agg(F.sum(F.col("r") * F.col("w")).alias("in")))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_iter: int = 300) -> DataFrame:
    """PageRank of users over distinct user-to-user follows, dangling mass spread evenly.

    Iterates r <- (1-d)/N + d * (incoming share + D/N) until the largest change
    of any rank falls below ``tol`` times 1/N; the remaining error is then a
    few ``tol`` relative to the smallest possible rank (1-d)/N.  Each
    iteration is one job that joins ranks to edges, sums the shares per target
    (combined map-side, so a much-followed user costs no more than others) and
    writes the new ranks, plus one aggregate for the largest change and the
    dangling mass.
    """
    u = ids(users(nodes), "v")
    n = u.count()
    e = user_follows(edges, nodes, drop_self=True).select(F.col("src").alias("u"), F.col("dst").alias("v"))
    outdeg = checkpointed(e.groupBy("u").agg(F.count(F.lit(1)).alias("out")))
    e = checkpointed(e.join(outdeg, "u").select("u", "v", (F.lit(1.0) / F.col("out")).alias("w")))
    ranks = checkpointed(u.join(outdeg.select(F.col("u").alias("v"), F.lit(False).alias("_d")), "v", "left")
                         .select("v", F.lit(1.0 / n).alias("r"), F.coalesce(F.col("_d"), F.lit(True)).alias("dangles")))
    dangling = ranks.agg(F.sum(F.when(F.col("dangles"), F.col("r")))).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = incoming_shares(e, ranks)
        base = (1.0 - damping) / n + damping * dangling / n
        before, ranks = ranks, checkpointed(ranks.join(contrib.hint("merge"), "v", "left").select(
            "v", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("in"), F.lit(0.0))).alias("r"), "dangles",
            F.col("r").alias("prev")))
        stats = ranks.agg(F.max(F.abs(F.col("r") - F.col("prev"))).alias("delta"),
                          F.sum(F.when(F.col("dangles"), F.col("r"))).alias("dangling")).first()
        discard(before)
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is None or stats["delta"] < tol / n:
            break
    else:
        raise RuntimeError(f"ranks are still changing after {max_iter} iterations")
    discard(e, outdeg)
    return ranks.select(F.col("v").alias("user_id"), F.col("r").alias("rank"))


def follow_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per user, the smallest user id of its undirected follow component; its own without neighbours."""
    follows = user_follows(edges, nodes, distinct=False, drop_self=True)
    groups = connected_components(follows.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return (ids(users(nodes), "node").join(groups, "node", "left")
            .select(F.col("node").alias("user_id"), F.coalesce("component", "node").alias("component")))


def label_propagation(edges: DataFrame, nodes: DataFrame, rounds: int = 5) -> DataFrame:
    """Per user, its community label after ``rounds`` synchronous label-propagation rounds.

    A user with neighbours takes the label most of them held in the previous
    round (each neighbour once), ties to the smallest label.  Label counts per
    (user, label) are aggregated first, then the winner per user is a
    ``max`` over (count, -label), so a user with a huge neighbourhood is
    reduced map-side like any other.
    """
    nb = checkpointed(neighbours(edges, nodes))
    labels = checkpointed(ids(users(nodes), "u").withColumn("c", F.col("u")))
    for _ in range(rounds):
        votes = (nb.join(labels.select(F.col("u").alias("v"), F.col("c").alias("lab")), "v")
                 .groupBy("u", "lab").agg(F.count(F.lit(1)).alias("n")))
        best = votes.groupBy("u").agg(F.max(F.struct(F.col("n"), (-F.col("lab")).alias("neg"))).alias("b"))
        before, labels = labels, checkpointed(
            labels.join(best, "u", "left").select("u", F.coalesce(-F.col("b.neg"), F.col("c")).alias("c")))
        discard(before)
    discard(nb)
    return labels.select(F.col("u").alias("user_id"), F.col("c").alias("community"))


def top_liked(edges: DataFrame, nodes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` photos with most likes, ties to the smaller id; unliked photos may fill ranks."""
    p = photos(nodes).select(F.col("node_id").alias("photo"), F.col("key").alias("filename"))
    order = [F.col("likes").desc(), F.col("photo").asc()]
    top = (p.join(likes_per_photo(edges, nodes), "photo", "left")
           .select("photo", "filename", F.coalesce(F.col("likes"), F.lit(0)).cast("long").alias("likes"))
           .orderBy(*order).limit(k))
    # At most k rows remain, so the global window below runs on k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col("photo").alias("photo_id"), "filename", "likes")
