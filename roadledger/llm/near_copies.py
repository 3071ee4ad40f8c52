"""Groups of near-duplicate documents: an LSH forest proposes pairs, full sets confirm them.

Every document becomes the set of its five-word shingles and a signature of 128 minimum hashes.
Each of the forest's trees sorts the documents by its own order of signature values; documents
with a long common prefix there are likely to be similar. A region of a tree is a set of
documents that agree in the first ``DEPTH`` values. Two documents with similarity 0.75 share a
region in at least one of the 32 trees except with odds of 5 in a million, and 0.8 with 5 in a
hundred million.

In a first pass each document is compared with one neighbour only, the pivot of its deepest region
that is not dense. Most groups are whole after that. The second pass looks at documents that share
a region but not yet a group. In small regions, all pairs that their signatures leave a chance of a
link are compared.

A dense region may hold thousands of documents, so its pairs are never listed. Its largest group
gives a core: the shingles that most of some members have. Two sets are linked exactly if seven
times their difference is at most the sum of their sizes, and two documents that differ from the
core in other shingles differ from each other in all of these. So the document nearest to the core
is linked with every document that any link of this kind reaches. What is left are links between
documents with many of their differences from the core in common, and these meet at the rarest
of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import ship_package, slices, stored
from roadledger.llm.words import mix, odd_multipliers, run_hashes, word_hashes
from roadledger.operators.graph import linked_groups

SHINGLE_WORDS = 5
# Linked if 100 * shared shingles >= LEAST_PERCENT * shingles of either.
LEAST_PERCENT = 75
TREES = 32
DEPTH = 4
# Deeper levels at which dense regions are cut further to choose a pivot.
DEEPER = (8, 12)
DENSE_REGION = 64
SIGNATURE = TREES * DEPTH
# One bit of each signature value is kept to rule out pairs. At similarity 0.75 an eighth of the
# bits differ; more than this many of 128 do with odds of about one in a hundred million.
MOST_DIFFERENT_BITS = 38
# A core consists of the shingles that most of so many members have. Any core gives the same links.
CORE_MEMBERS = 31


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z.

    A text with fewer than five words has one shingle, all its words; without words, none.
    """
    words, bounds = word_hashes(texts, lower=True)
    runs = run_hashes(words, SHINGLE_WORDS)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(runs[start : end - SHINGLE_WORDS + 1]))
        else:
            sets.append(run_hashes(words[start:end], end - start) if end > start else runs[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum hashes of non-empty sets, one row each."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    heads = np.cumsum([0, *map(len, sets[:-1])])
    factors = (odd_multipliers(SIGNATURE, seed=77) >> np.uint64(31)).astype(np.uint32) | 1
    out = np.empty((len(sets), SIGNATURE), np.uint32)
    for column, factor in enumerate(factors):
        out[:, column] = np.minimum.reduceat(values * factor, heads)
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = odd_multipliers(max(DEEPER) + 1, seed=5)
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(part.column("text"))
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            n = len(sets)
            digest, bits = np.zeros((n, 2), np.uint64), np.zeros((n, 2), np.uint64)
            trees = np.zeros((n, TREES, 1 + len(DEEPER)), np.uint64)
            if len(full):
                some = [sets[i] for i in full]
                every, heads = np.concatenate(some), np.cumsum([0, *map(len, some[:-1])])
                digest[full, 0] = np.add.reduceat(mix(every + np.uint64(1)), heads)
                digest[full, 1] = np.add.reduceat(mix(every ^ np.uint64(0x5555)), heads)
                values = signatures(some)
                packed = np.packbits((mix(values.astype(np.uint64)) & np.uint64(1)).astype(bool), 1)
                bits[full] = packed.view(np.uint64)
                for level, depth in enumerate((DEPTH, *DEEPER)):
                    order = (np.arange(TREES)[:, None] * DEPTH + np.arange(depth)) % SIGNATURE
                    prefix = (values[:, order] * factors[:depth]).sum(axis=2, dtype=np.uint64)
                    prefix += np.arange(1, TREES + 1, dtype=np.uint64) * factors[-1]
                    trees[full, :, level] = mix(prefix)
            levels = [
                pa.ListArray.from_arrays(
                    np.arange(0, (n + 1) * TREES, TREES, dtype=np.int32),
                    np.ascontiguousarray(trees[:, :, level]).view(np.int64).ravel(),
                ) for level in range(trees.shape[2])
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()),
                 *(pa.array(np.ascontiguousarray(x[:, k]).view(np.int64))
                   for x in (digest, bits) for k in (0, 1)), *levels],
                ["doc_id", "n_shingles", "set_a", "set_b", "bits_a", "bits_b",
                 *(f"level_{k}" for k in range(len(levels)))],
            )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for part in slices(batch):
            keep = []
            for one, other in zip(shingle_sets(part.column("text")),
                                  shingle_sets(part.column("other_text"))):
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= LEAST_PERCENT * (len(one) + len(other) - both))
            yield part.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    one = texts.select(F.col("doc_id").alias("src"), "text")
    other = texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("other_text"))
    return pairs.join(one, "src").join(other, "dst").mapInArrow(_confirm, "src long, dst long")


def _sizes_fit(one: Column, other: Column) -> Column:
    return 100 * F.least(one, other) >= LEAST_PERCENT * F.greatest(one, other)


def _bits_fit(one: str, other: str) -> Column:
    """Whether two signatures leave a chance of a link; ``one`` and ``other`` prefix the columns."""
    return MOST_DIFFERENT_BITS >= (F.bit_count(F.col(f"{one}bits_a").bitwiseXOR(F.col(f"{other}bits_a")))
            + F.bit_count(F.col(f"{one}bits_b").bitwiseXOR(F.col(f"{other}bits_b"))))


def _open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of regions that hold more than one component, with their component."""
    known = (
        members.select("doc_id", "n_shingles", "bits_a", "bits_b", "level_0")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    mixed = (
        known.groupBy("level_0")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low < high").select("level_0")
    )
    return known.join(mixed, "level_0", "left_semi")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of each text, with its ``crowd``."""
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(part.column("text"))
            crowds = part.column("crowd").take(pa.array(np.repeat(np.arange(len(sets)), [*map(len, sets)])))
            yield pa.RecordBatch.from_arrays(
                [crowds, pa.array(np.concatenate(sets).view(np.int64))], ["crowd", "shingle"]
            )


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that only the text or only the core has."""
    for batch in batches:
        for part in slices(batch):
            cores = part.column("core")
            apart = [
                np.setxor1d(own.view(np.int64), cores[i].values.to_numpy())
                for i, own in enumerate(shingle_sets(part.column("text")))
            ]
            bounds = np.cumsum([0, *map(len, apart)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("crowd", "doc_id", "component", "n_shingles")),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(apart)))],
                ["crowd", "doc_id", "component", "n_shingles", "apart"],
            )


def _crowds(dense: DataFrame) -> DataFrame:
    """The members of dense regions, all regions with the same largest component taken together."""
    largest = (
        dense.groupBy("level_0", "component").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("level_0").agg(F.max_by("component", F.struct("n", "component")).alias("crowd"))
    )
    return dense.join(largest, "level_0").select("crowd", "doc_id", "component", "n_shingles").distinct()


def _dense_links(dense: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (src, dst) that join all documents of dense regions which any links join.

    With d the number of shingles in which a document differs from the core, and its ``excess`` 7 * d
    less its size, two documents with s differences in common are linked exactly if 14 * s is at
    least the sum of their excesses.
    """
    crowds = stored(_crowds(dense), "crowds")
    place = F.row_number().over(Window.partitionBy("crowd").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = crowds.filter("component = crowd").withColumn("place", place)
    chosen = chosen.filter(F.col("place") <= CORE_MEMBERS).select("crowd", "doc_id")
    most = chosen.groupBy("crowd").agg((F.count(F.lit(1)) / 2).alias("half"))
    cores = (
        chosen.join(texts, "doc_id").select("crowd", "text")
        .mapInArrow(_shingle_rows, "crowd long, shingle long")
        .groupBy("crowd", "shingle").agg(F.count(F.lit(1)).alias("n"))
        .join(most, "crowd").filter("n > half")
        .groupBy("crowd").agg(F.collect_list("shingle").alias("core"))
    )
    no_core = F.array().cast("array<long>")
    apart = (
        crowds.join(texts, "doc_id").join(cores, "crowd", "left")
        .withColumn("core", F.coalesce("core", no_core))
        .mapInArrow(_differences, "crowd long, doc_id long, component long, n_shingles long, "
                                  "apart array<long>")
        .withColumn("excess", 7 * F.size("apart") - F.col("n_shingles"))
    )
    apart = stored(apart, "differences")
    nearest = apart.groupBy("crowd").agg(
        F.min("excess").alias("least"), F.min_by("doc_id", F.struct("excess", "doc_id")).alias("middle")
    )
    apart = apart.join(nearest, "crowd").withColumn("far", F.col("excess") + F.col("least") > 0)
    sure = apart.filter("NOT far AND doc_id != middle").select(
        F.least("doc_id", "middle").alias("src"), F.greatest("doc_id", "middle").alias("dst")
    )

    # A pair that is left has a far document in it. So many differences it must share at least:
    partner = F.when(F.col("far"), F.col("least")).otherwise(1 - F.col("least"))
    needed = F.ceil((F.col("excess") + partner) / 14).cast("int")
    single = apart.select("crowd", "doc_id", "component", "excess", "far", needed.alias("needed"),
                          F.explode("apart").alias("shingle"))
    common = single.groupBy("crowd", "shingle").agg(
        F.count(F.lit(1)).alias("n"), F.max("far").alias("any_far")
    ).filter("n > 1 AND any_far").drop("any_far")
    key = ["crowd", "doc_id", "component", "excess", "far", "needed"]
    ordered = (
        single.join(common, ["crowd", "shingle"]).groupBy(*key)
        .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
        .filter(F.size("common") >= F.col("needed"))
    )
    # Sorted from the rarest on, two documents that share as many meet before the last ``needed``.
    first = F.slice("common", F.lit(1), F.size("common") - F.col("needed") + 1)
    meeting = stored(
        ordered.select(*key, F.size("common").alias("size"), F.posexplode(first).alias("at", "one"))
        .select("crowd", "doc_id", "component", "excess", "far", F.col("one.shingle").alias("shingle"),
                (F.col("size") - F.col("at")).alias("left")), "meeting-points"
    )
    a, b = meeting.filter("far").alias("a"), meeting.alias("b")
    pairs = a.join(
        b,
        (F.col("a.crowd") == F.col("b.crowd")) & (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.component") != F.col("b.component"))
        & (14 * F.least("a.left", "b.left") >= F.col("a.excess") + F.col("b.excess")),
    ).select(F.least("a.doc_id", "b.doc_id").alias("src"),
             F.greatest("a.doc_id", "b.doc_id").alias("dst")).distinct()
    return sure.unionByName(_linked(pairs, texts))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after more links between documents."""
    if links.isEmpty():
        return groups
    of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_in"))
    between = (
        links.join(of("src"), "src", "left").join(of("dst"), "dst", "left")
        .select(F.coalesce("src_in", "src").alias("src"), F.coalesce("dst_in", "dst").alias("dst"))
    )
    found = linked_groups(between).withColumnRenamed("component", "lower")
    alone = found.join(groups, "node", "left_anti").select("node", F.col("lower").alias("component"))
    moved = (
        groups.join(found.withColumnRenamed("node", "component"), "component", "left")
        .select("node", F.coalesce("lower", "component").alias("component"))
    )
    return stored(moved.unionByName(alone), "merged-groups")


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """Put documents linked by similarity, directly or through others, into one group.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and kept (whether it
    is that one). Texts that are null or hold no word are linked with nothing. Rows without a
    doc_id are left out, and rows that repeat a doc_id are one document with the first's text.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    levels = [f"level_{k}" for k in range(1 + len(DEEPER))]
    sketches = stored(documents.mapInArrow(
        _sketches,
        "doc_id long, n_shingles long, set_a long, set_b long, bits_a long, bits_b long, "
        + ", ".join(f"{c} array<long>" for c in levels),
    ), "sketches")

    # Documents with the same set are one from here on; the smallest id stands for them.
    same_set = stored(
        sketches.filter("n_shingles > 0").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "same-sets"
    )
    distinct = sketches.join(
        same_set.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"
    )
    trees = distinct.select(
        "doc_id", "n_shingles", "bits_a", "bits_b", F.explode(F.arrays_zip(*levels)).alias("at")
    ).select("doc_id", "n_shingles", "bits_a", "bits_b", "at.*")
    shared = (
        trees.groupBy("level_0").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    )
    members = stored(trees.join(shared, "level_0").drop("n"), "region-members")

    # First pass: each document and the pivot that most of its trees agree on.
    regions = members.select("doc_id", "n_shingles", F.posexplode(F.array(*levels)))
    rank = F.struct(F.xxhash64("doc_id"), "doc_id", "n_shingles")
    pivots = stored(
        regions.groupBy("pos", "col").agg(F.count(F.lit(1)).alias("n"), F.min(rank).alias("pivot"))
        .filter("n > 1"), "pivots"
    )
    usable = (F.col("n") <= DENSE_REGION) | (F.col("pos") == len(DEEPER))
    votes = (
        regions.join(pivots, ["pos", "col"])
        .filter((F.col("pivot.doc_id") != F.col("doc_id"))
                & _sizes_fit(F.col("n_shingles"), F.col("pivot.n_shingles")))
        .groupBy("doc_id", F.col("pivot.doc_id").alias("other"))
        .agg(F.count(F.when(usable, 1)).alias("near"), F.count(F.lit(1)).alias("all"))
        .groupBy("doc_id").agg(F.max(F.struct("near", "all", "other")).alias("best"))
    )
    nearest = stored(
        votes.select(F.least("doc_id", "best.other").alias("src"),
                     F.greatest("doc_id", "best.other").alias("dst")).distinct(), "first-pairs"
    )
    candidates = members.select("doc_id").distinct()
    texts = stored(
        documents.dropDuplicates(["doc_id"]).join(candidates, "doc_id", "left_semi"),
        "candidate-texts",
    )
    links = stored(_linked(nearest, texts), "first-links")
    groups = linked_groups(links)

    # Second pass: documents that met in a region but are not in one group yet.
    open_members = stored(_open_members(members, groups), "open-members")
    dense = open_members.groupBy("level_0").count().filter(F.col("count") > DENSE_REGION)
    few = open_members.join(dense, "level_0", "left_anti")
    a, b = few.alias("a"), few.alias("b")
    others = a.join(
        b,
        (F.col("a.level_0") == F.col("b.level_0")) & (F.col("a.doc_id") < F.col("b.doc_id"))
        & (F.col("a.component") != F.col("b.component")) & _bits_fit("a.", "b.")
        & _sizes_fit(F.col("a.n_shingles"), F.col("b.n_shingles")),
    ).select(F.col("a.doc_id").alias("src"), F.col("b.doc_id").alias("dst")).distinct()
    others = _linked(others.join(nearest, ["src", "dst"], "left_anti"), texts)
    among_many = _dense_links(open_members.join(dense, "level_0", "left_semi"), texts)
    groups = _merged(groups, stored(others.unionByName(among_many), "other-links"))

    first = same_set.filter("copies > 1").select("set_a", "set_b", "first_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(first, ["set_a", "set_b"], "left")
        .withColumn("node", F.when(F.col("n_shingles") > 0, F.coalesce("first_id", "doc_id"))
                    .otherwise(F.col("doc_id")))
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
