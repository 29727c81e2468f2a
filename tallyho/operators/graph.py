"""Property graphs as two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Parallel edges and self-loops are kept. Every operator is a join or an aggregation over these
tables; none of them moves a vertex's whole neighbourhood into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.ranking import top_k_per_group
from tallyho.session import shared_folder


def consistent_vertices(vertices: DataFrame, edges: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """One vertex per id seen in ``vertices`` or on either end of an edge.

    Duplicate ids keep the attributes of the row whose attribute tuple is least (nulls first); ids found
    only on edges get null attributes. Repeated accounts and the many mentions of an id on edges are made distinct
    by hashing, so only distinct rows are ever sorted.
    """
    attr_struct = F.struct(*[F.col(a) for a in attrs])
    accounts = vertices.select("id", *attrs).distinct().select("id", attr_struct.alias("_a"))
    seen = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    ids = accounts.unionByName(seen, allowMissingColumns=True)
    return ids.groupBy("id").agg(F.min("_a").alias("_a")).select("id", *[F.col(f"_a.{a}") for a in attrs])


def edge_triplets(edges: DataFrame, vertices: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Each edge with ``src_<attr>`` and ``dst_<attr>`` from the vertex table (null for unknown ids)."""
    src = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(src, "src", "left").join(dst, "dst", "left")


def aggregate_messages(edges: DataFrame, target: str, message: Column, merge, out_col: str) -> DataFrame:
    """Every edge sends ``message`` to its ``target`` end ('src' or 'dst'); messages merge per vertex.

    ``merge`` is an aggregate function such as ``F.sum`` or ``F.max``; vertices without messages are absent.
    """
    return edges.select(F.col(target).alias("id"), message.alias("_m")).groupBy("id").agg(
        merge("_m").alias(out_col))


def map_vertices(vertices: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Derive vertex attributes (``name -> expression``); the edges are untouched."""
    return vertices.withColumns(columns)


def walk_depth(vertices: DataFrame, edges: DataFrame, rounds: int, out_col: str = "distance",
               checkpoint_every: int = 2) -> DataFrame:
    """For each vertex, the smaller of ``rounds`` and the length of the longest walk ending there.

    Walks may repeat vertices and edges, so a vertex reachable from a cycle gets ``rounds``. Round ``r``
    finds the set of vertices that end a walk of length ``r`` as the targets of edges leaving the set of
    round ``r - 1``; the sets shrink as ``r`` grows, so a vertex's depth is the last round it appears in.
    Only distinct (src, dst) pairs matter, and each round is a semi-join plus a distinct, whose map-side
    reduction keeps a heavily followed vertex from swamping one task. The frontier is checkpointed every
    ``checkpoint_every`` rounds so the plan stays small for any number of rounds, and the loop stops
    early once the frontier is empty.
    """
    if rounds < 0:
        raise ValueError("rounds must be a finite, non-negative number")
    if rounds > 2:
        # Later rounds all read the pairs: make them distinct once and keep them in the shared checkpoint folder.
        shared_folder(edges.sparkSession)
        pairs = edges.select("src", "dst").distinct().checkpoint(eager=True)
    else:
        pairs = edges.select("src", "dst")
    frontier = None
    reached = []
    for r in range(1, rounds + 1):
        if frontier is None:
            frontier = edges.select(F.col("dst").alias("id")).distinct()
        else:
            frontier = pairs.join(frontier.withColumnRenamed("id", "src"), "src", "left_semi") \
                .select(F.col("dst").alias("id")).distinct()
        if r % checkpoint_every == 0 and r < rounds:
            frontier = frontier.checkpoint()
            if frontier.isEmpty():
                break
        reached.append(frontier.withColumn("_r", F.lit(r)))
    depth_cols = [c for c in vertices.columns]
    if not reached:
        return map_vertices(vertices, {out_col: F.lit(0)})
    levels = reached[0]
    for part in reached[1:]:
        levels = levels.unionByName(part)
    depth = levels.groupBy("id").agg(F.max("_r").alias(out_col))
    return vertices.join(depth, "id", "left").select(
        *depth_cols, F.coalesce(F.col(out_col), F.lit(0)).cast("int").alias(out_col))


def influence(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``id`` and ``influence`` of every vertex: the share of time a random walk along the edges spends there.

    The walk follows one of a vertex's distinct links, or jumps to any vertex with probability ``1 - damping`` and
    wherever no link leaves. Parallel edges count once and self-loops not at all. Jumps land evenly, so they only scale
    the result: rounds of "one plus what arrives" run until no value grows by more than ``tolerance`` of
    itself, and the values are then divided by their sum. ``vertices`` must hold both ends of every edge.
    """
    shared_folder(edges.sparkSession)
    links = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    share = links.groupBy("src").agg((damping / F.count(F.lit(1))).alias("share"))
    links = links.join(share, "src").checkpoint()
    now = vertices.select("id", F.lit(1.0).alias("value"), F.lit(0.0).alias("before")).checkpoint()
    while True:
        growth, total = now.agg(F.max(1 - F.col("before") / F.col("value")), F.sum("value")).first()
        if growth is None or growth <= tolerance:
            return now.select("id", (F.col("value") / F.lit(total)).alias("influence"))
        arriving = links.join(now.select(F.col("id").alias("src"), "value"), "src").select(
            F.col("dst").alias("id"), (F.col("value") * F.col("share")).alias("value"), F.lit(0.0).alias("before"))
        kept = now.select("id", F.lit(1.0).alias("value"), F.col("value").alias("before"))
        now = kept.unionByName(arriving).groupBy("id").agg(
            F.sum("value").alias("value"), F.sum("before").alias("before")).checkpoint()


def link_suggestions(vertices: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """For every vertex, the ``k`` others it has no link to that most of the vertices it links to do link to.

    Returns ``id``, ``rank``, ``suggested_id`` and ``common``, the number of vertices in between; these need not be in
    ``vertices``. Ties go to the lower id. Parallel edges count once and self-loops not at all.

    Chains of two links are counted pair by pair, except through hubs: vertices that more chains pass than there are links.
    All vertices that link to the same hubs share one list of what these link to, best first. Only the vertex
    itself and what it links to already are passed over, so it needs ``k`` entries more than these of that list.
    """
    shared_folder(edges.sparkSession)
    known = vertices.select("id").distinct()
    links = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint()
    start = links.join(known.withColumnRenamed("id", "src"), "src", "left_semi").select(F.col("src").alias("id"), F.col("dst").alias("via"))
    end = links.join(known.withColumnRenamed("id", "dst"), "dst", "left_semi").select(
        F.col("src").alias("via"), F.col("dst").alias("suggested_id"))
    count = F.count(F.lit(1))
    hubs = start.groupBy("via").agg(count.alias("into")).join(end.groupBy("via").agg(count.alias("out")), "via").filter(
        F.col("into").cast("double") * F.col("out") > links.count()).select("via").checkpoint()

    readers = start.join(hubs, "via", "left_semi").groupBy("id").agg(F.sort_array(F.collect_list("via")).alias("hubs")).join(
        start.groupBy("id").agg(count.alias("out")), "id").checkpoint()
    shared = readers.groupBy("hubs").agg(F.max("out").alias("most")).select("hubs", "most", F.explode("hubs").alias("via")).join(
        end, "via").groupBy("hubs", "suggested_id").agg(count.alias("shared"), F.max("most").alias("most")).checkpoint()
    best_first = Window.partitionBy("hubs").orderBy(F.desc("shared"), "suggested_id")
    lists = shared.withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= F.col("most") + k + 1)
    through_hubs = readers.select("id", "hubs", F.explode(F.sequence(F.lit(1), (F.col("out") + k + 1).cast("int"))).alias("place")).join(
        lists, ["hubs", "place"]).select("id", "suggested_id", F.col("shared").alias("common"))

    others = start.join(hubs, "via", "left_anti").join(end, "via").groupBy("id", "suggested_id").agg(count.alias("common"))
    others = others.join(readers.select("id", "hubs"), "id", "left").join(
        shared.select("hubs", "suggested_id", "shared"), ["hubs", "suggested_id"], "left").select(
        "id", "suggested_id", (F.col("common") + F.coalesce("shared", F.lit(0))).alias("common"))
    common = others.unionByName(through_hubs).filter(F.col("id") != F.col("suggested_id")).groupBy("id", "suggested_id").agg(
        F.max("common").alias("common"))
    new = common.join(links.toDF("id", "suggested_id"), ["id", "suggested_id"], "left_anti")
    return top_k_per_group(new, ["id"], [F.col("common").desc(), F.col("suggested_id")], k).select(
        "id", "rank", "suggested_id", "common")


def contact_triangles(edges: DataFrame) -> DataFrame:
    """``id``, ``contacts`` and ``triangles`` of every vertex joined to another one by an edge in either direction.

    ``triangles`` counts the pairs of a vertex's contacts that are contacts of each other. Every pair is listed
    once, at its end with fewer contacts. No such list exceeds the square root of twice the number of pairs, however
    popular a vertex is, and each triangle shows up once, where the lists of a pair's two ends overlap.
    """
    shared_folder(edges.sparkSession)
    pairs = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    contacts = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("contacts"))
    ends = [contacts.select(F.col("id").alias(end), F.struct("contacts", "id").alias(f"end_{end}")) for end in ("a", "b")]
    lists = pairs.join(ends[0], "a").join(ends[1], "b").groupBy(F.least("end_a", "end_b")["id"].alias("id")).agg(
        F.collect_list(F.greatest("end_a", "end_b")["id"]).alias("listed")).checkpoint()
    overlaps = lists.select("id", "listed", F.explode("listed").alias("other")).join(
        lists.select(F.col("id").alias("other"), F.col("listed").alias("others")), "other").select(
        "id", "other", F.array_intersect("listed", "others").alias("common")).filter(F.size("common") > 0)
    count = lambda vertex, n: F.struct(vertex.alias("id"), n.cast("bigint").alias("n"))
    corners = overlaps.select(F.inline(F.concat(
        F.array(count(F.col("id"), F.size("common")), count(F.col("other"), F.size("common"))),
        F.transform("common", lambda third: count(third, F.lit(1))))))
    triangles = corners.groupBy("id").agg(F.sum("n").alias("triangles"))
    return contacts.join(triangles, "id", "left").select(
        "id", "contacts", F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles"))


def quickest_paths(links: DataFrame, source: Column) -> DataFrame:
    """``id``, ``time`` and ``rides`` of every vertex that chains of ``links(src, dst, time)`` reach from ``source``.

    ``time`` is the least total of any chain and ``rides`` the fewest links among the chains with that total. Times are
    positive whole numbers. Each round only follows the links that leave vertices improved by the last one.
    """
    shared_folder(links.sparkSession)
    links = links.filter(F.col("dst") != source).checkpoint()
    cost = lambda time, rides: F.struct(time.alias("time"), rides.alias("rides"))
    best = links.filter(F.col("src") == source).groupBy(F.col("dst").alias("id")).agg(
        F.min(cost(F.col("time"), F.lit(1))).alias("cost")).withColumn("improved", F.lit(True)).checkpoint()
    while not (fresh := best.filter("improved")).isEmpty():
        longer = links.join(fresh.select(F.col("id").alias("src"), "cost"), "src").select(
            F.col("dst").alias("id"), cost(F.col("time") + F.col("cost.time"), F.col("cost.rides") + 1).alias("cost"))
        found = best.select("id", "cost", F.col("cost").alias("had")).unionByName(longer, allowMissingColumns=True)
        best = found.groupBy("id").agg(F.min("cost").alias("cost"), F.max("had").alias("had")).select(
            "id", "cost", (~F.col("cost").eqNullSafe(F.col("had"))).alias("improved")).checkpoint()
    return best.select("id", "cost.time", "cost.rides")
