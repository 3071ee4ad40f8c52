"""The route graph: shortest road distances and connected networks of posts.

Distances are found in tiles of paths between blocks of posts, components by joins until nothing
changes. The state is bounded by the post table, which is reference data (posts x posts paths for
distances, one row per post for components), not by the fact tables. Each round's result is written
to a table in the shared checkpoint folder and read back, so lineage stays one round deep and a lost
executor recomputes one round only.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.session import job_folder


class RoundStore:
    """Writes each round's state under one folder in the shared checkpoint location."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = job_folder(spark, job, uuid.uuid4().hex)
        self.round = 0

    def save(self, df: DataFrame) -> DataFrame:
        self.round += 1
        path = f"{self.root}/round={self.round:05d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def directed_edges(routes: DataFrame) -> DataFrame:
    """One weighted edge per ordered pair with a distance: the least stored distance."""
    return (
        routes.where(F.col("distance").isNotNull())
        .groupBy("from_post", "to_post")
        .agg(F.min("distance").cast("long").alias("weight"))
    )


# A path's length and number of edges in one number, so that the least number is the shortest path with
# the fewest edges. Two unreached paths can still be added.
HOPS_BITS = 24
UNREACHED = 2**61
BLOCK_NODES = 1024
ROWS_AT_ONCE = 32  # so that what NumPy works on stays in the processor's cache


def _tile_functions(side: int):
    """Column functions of tiles. A tile holds the paths from one block of ``side`` nodes to another, row
    by row; NULL has no path.

    ``closed(paths)`` are the shortest paths within a block. ``shorter(paths, left, right)`` also takes the
    ways that go by ``left``, then ``right``."""

    def opened(paths):
        if paths is None:
            return np.full((side, side), UNREACHED)
        return np.frombuffer(paths, "int64").reshape(side, side)

    def shorten(paths, left, right):
        for k in np.flatnonzero((left < UNREACHED).any(axis=0)):
            for top in range(0, side, ROWS_AT_ONCE):
                part = paths[top : top + ROWS_AT_ONCE]
                np.minimum(part, left[top : top + ROWS_AT_ONCE, k, None] + right[k], out=part)
        return paths.tobytes()

    def closed(paths):
        within = opened(paths).copy()
        return shorten(within, within, within)

    def shorter(paths, left, right):
        return paths if left is None else shorten(opened(paths).copy(), opened(left), opened(right))

    return F.udf(closed, "binary"), F.udf(shorter, "binary")


def shortest_distances(
    spark: SparkSession, edges: DataFrame, targets: DataFrame
) -> DataFrame:
    """(source, node, km, hops) for the pairs in ``targets`` (source, node) that are connected: least
    total weight, fewest hops among equally short paths. Weights are not negative.

    Blocked Floyd-Warshall: nodes are dealt into blocks in the order of their ids, and the paths from
    one block to another are one tile. A round lets all paths go through one more block, so the number
    of rounds is that of blocks, however many edges a path has. A task holds a few tiles of at most 8 MB;
    tiles without a path do not exist."""
    store = RoundStore(spark, "route_shortest_distance")
    ends = [edges.select("from_post"), edges.select("to_post"), targets.select("source")]
    nodes = ends[0].union(ends[1]).union(ends[2]).toDF("node").where("node IS NOT NULL").distinct()
    places = store.save(
        nodes.orderBy("node").rdd.map(lambda row: row[0]).zipWithIndex().toDF("node long, place long")
    )
    n_nodes = places.count()
    n_blocks = -(-n_nodes // BLOCK_NODES)
    side = -(-n_nodes // max(n_blocks, 1)) or 1
    closed, shorter = _tile_functions(side)

    def placed(pairs: DataFrame, source: str, node: str) -> DataFrame:
        """``pairs`` with their tile (``i``, ``j``) and their ``cell`` in it."""
        starts = places.select(F.col("node").alias(source), F.col("place").alias("start"))
        stops = places.select(F.col("node").alias(node), F.col("place").alias("stop"))
        return pairs.join(starts, source).join(stops, node).withColumns({
            "i": F.expr(f"start div {side}"), "j": F.expr(f"stop div {side}"),
            "cell": F.expr(f"start % {side} * {side} + stop % {side}"),
        })

    @F.udf("binary")
    def tile(cells, lengths):
        paths = np.full(side * side, UNREACHED)
        np.minimum.at(paths, cells, lengths)
        return paths.tobytes()

    @F.udf("array<long>")
    def lengths_at(paths, cells):
        return np.frombuffer(paths, "int64")[cells].tolist()

    length = F.shiftleft(F.col("weight").cast("long"), HOPS_BITS) + 1
    steps = edges.select("from_post", "to_post", length.alias("length")).unionByName(
        places.select(F.col("node").alias("from_post"), F.col("node").alias("to_post"),
                      F.lit(0).cast("long").alias("length"))
    )
    cells = placed(steps, "from_post", "to_post").groupBy("i", "j").agg(
        F.collect_list(F.struct("cell", "length")).alias("cells")
    )
    tiles = store.save(cells.select("i", "j", tile("cells.cell", "cells.length").alias("paths")))
    for k in range(n_blocks):
        in_row, in_column = F.col("i") == k, F.col("j") == k
        pivot = tiles.where(in_row & in_column).select(closed("paths").alias("pivot"))
        lines = store.save(
            tiles.where(in_row | in_column).crossJoin(F.broadcast(pivot)).select(
                "i", "j", shorter(
                    "paths", F.when(in_row, F.col("pivot")).otherwise(F.col("paths")),
                    F.when(in_row, F.col("paths")).otherwise(F.col("pivot")),
                ).alias("paths"),
            )
        )
        if n_blocks == 1:
            tiles = lines
            break
        ways = lines.where(in_column & ~in_row).select("i", F.col("paths").alias("left")).crossJoin(
            lines.where(in_row & ~in_column).select("j", F.col("paths").alias("right"))
        )
        others = tiles.where(~in_row & ~in_column).join(ways, ["i", "j"], "full")
        others = others.select("i", "j", shorter("paths", "left", "right").alias("paths"))
        tiles = store.save(others.unionByName(lines))
    wanted = placed(targets.select("source", "node").distinct(), "source", "node").groupBy("i", "j").agg(
        F.collect_list(F.struct("source", "node", "cell")).alias("pairs")
    )
    found = wanted.join(tiles, ["i", "j"]).select("pairs", lengths_at("paths", "pairs.cell").alias("path"))
    found = found.select(F.explode(F.arrays_zip("pairs", "path")).alias("p")).select("p.pairs.*", "p.path")
    hops = F.col("path").bitwiseAND(F.lit(2**HOPS_BITS - 1))
    return found.where(F.col("path") < UNREACHED).select(
        "source", "node", F.shiftright("path", HOPS_BITS).alias("km"), hops.cast("int").alias("hops")
    )


def route_shortest_distance(spark: SparkSession, routes: DataFrame, forms: DataFrame) -> DataFrame:
    """Shortest road distance for every post pair that work forms travel without a stored
    route; km and hops are NULL when the destination is unreachable."""
    targets = RoundStore(spark, "unrouted_pairs").save(
        forms.where(
            F.col("from_post").isNotNull()
            & F.col("to_post").isNotNull()
            & (F.col("from_post") != F.col("to_post"))
        )
        .select("from_post", "to_post")
        .distinct()
        .join(routes.select("from_post", "to_post"), ["from_post", "to_post"], "left_anti")
    )
    dist = shortest_distances(
        spark, directed_edges(routes),
        targets.select(F.col("from_post").alias("source"), F.col("to_post").alias("node")),
    )
    found = dist.select(
        F.col("source").alias("from_post"), F.col("node").alias("to_post"), "km", "hops"
    )
    return targets.join(found, ["from_post", "to_post"], "left").select(
        "from_post", "to_post", F.col("km").cast("long").alias("km"), F.col("hops").cast("int").alias("hops")
    )


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (src, dst): the least node it is linked with,
    directly or through others.

    Each round ties all neighbours of a node to the least of them, first the larger neighbours,
    then the smaller ones, so paths shrink to stars in a logarithmic number of rounds. It ends
    when a round changes no edge.
    """
    store = RoundStore(links.sparkSession, "linked_groups")
    edges = store.save(
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("lower"))
        .distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
        least = both.groupBy("node").agg(F.min("lower").alias("least"))
        tied = (
            both.join(least, "node").where(F.col("lower") > F.col("node"))
            .select(F.col("lower").alias("node"), F.least("node", "least").alias("lower"))
            .distinct()
        )
        least = tied.groupBy("node").agg(F.min("lower").alias("least"))
        edges = store.save(
            tied.join(least, "node").where(F.col("lower") != F.col("least"))
            .select(F.col("lower").alias("node"), F.col("least").alias("lower"))
            .unionByName(least.select("node", F.col("least").alias("lower")))
            .distinct()
        )
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "lower").cast("decimal(38,0)"))
        ).first()
        if now == state:
            break
        state = now
    return edges.select("node", F.col("lower").alias("component")).unionByName(
        edges.select(F.col("lower").alias("node"), F.col("lower").alias("component")).distinct()
    )


def post_route_components(spark: SparkSession, routes: DataFrame, posts: DataFrame) -> DataFrame:
    """Connected networks of posts, routes taken both ways: each post's component is the
    least post id reachable from it."""
    links = routes.where(F.col("from_post").isNotNull() & F.col("to_post").isNotNull()).select(
        F.col("from_post").alias("src"), F.col("to_post").alias("dst")
    )
    nodes = (
        posts.select(F.col("post_id").alias("node"))
        .unionByName(links.select(F.col("src").alias("node")))
        .unionByName(links.select(F.col("dst").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    labels = nodes.join(linked_groups(links), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("post_id"), "component", "size"
    )
