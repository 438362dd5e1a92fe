"""Merkle manifest of a dataset: one root digest, a proof for each row, and a version for each tampered row.

Every row is a leaf. The leaves of one language form a binary tree in ascending id order, and the
languages' roots form the top tree, in ascending order with null first. A run of fewer than two
nodes is hashed alone. Trees are built and read in aligned blocks of 4096 nodes, so a task holds
one block at a time, however large a language is; a block's top node is a leaf of the next round.

The tree is persistent. Tampering with a leaf never changes stored nodes: it makes a version that
consists of the new leaf and of copies of its ancestors, and shares every other node. A block's
versions are continued through the upper blocks in the block's own task, along the one path that
they share, so the upper levels gather no versions from elsewhere.

Rows without an id come first, rows with equal ids are ordered by digest, and equal rows are equal
leaves next to each other. Null and empty texts have different leaves. Texts of any length are
hashed whole. No rows give no manifest rows. Columns other than the five hashed ones are ignored.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeout.llm.frames import in_split, partitions, staged, table

BLOCK_LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, position bigint, size bigint, digest string"
PATH = "tree string, position bigint, subroot string, root string, path array<string>"
PROOF = ("doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
         "version array<string>")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """A row's digest: every field with its length, so that no two rows run together; `changed` replaces fields."""
    def field(name: str) -> Column:
        text = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Nodes with their `position` in their tree and the tree's `size`.

    The nodes are sorted by range over all tasks; each range's counts give the next one's offset.
    """
    spark = nodes.sparkSession
    ranges = staged(nodes.repartitionByRange(partitions(spark), "tree", *order).sortWithinPartitions("tree", *order)
                    .withColumns({"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "merkle_order")
    of_tree = Window.partitionBy("tree")
    offsets = (ranges.groupBy("tree", "range").agg(F.min("at").alias("start"), F.count("*").alias("n"))
               .select("tree", "range", (F.sum("n").over(of_tree.orderBy("range")) - F.col("n") - F.col("start")).alias("offset"),
                       F.sum("n").over(of_tree).alias("size")))
    return ranges.join(offsets, ["tree", "range"]).select(*nodes.columns, (F.col("at") + F.col("offset")).alias("position"), "size")


def blocks_of(nodes: DataFrame, height: int) -> DataFrame:
    """The nodes with their aligned block of 2 ** `height` nodes."""
    return nodes.withColumn("block", F.shiftright("position", height))


def climb(digests: list[str], size: int, height: int) -> list[list[str]]:
    """A block's levels, from its nodes up to its top node or to the root of a tree of `size` nodes."""
    levels = [digests]
    for _ in range(min(height, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """The way from node `at` to the block's top: '<' or '>' and the sibling on that side, or '' for a lone node."""
    path = []
    for level in levels[:-1]:
        path.append("<" + level[at - 1] if at & 1 else ">" + level[at + 1] if at + 1 < len(level) else "")
        at >>= 1
    return path


def copied(leaf: str, path: list[str]) -> list[str]:
    """The nodes of the version in which `leaf` stands at the start of `path`, from the leaf to the new root."""
    version = [leaf]
    for step in path:
        node = version[-1]
        version.append(digest(step[1:] + node if step[:1] == "<" else node + step[1:]))
    return version


def grown(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The stored tree: the leaves, then the top nodes of each round's blocks, until every tree has its root."""
    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, position, size = (block[c][0].as_py() for c in ("tree", "block", "size"))
        root = climb(block["digest"].to_pylist(), size, height)[-1][0]
        return pa.table({"tree": pa.array([tree], pa.string()), "position": [position],
                         "size": [-(-size >> height)], "digest": [root]})

    levels = [leaves]
    while not (growing := levels[-1].where("size > 1")).isEmpty():
        growing = blocks_of(growing.select("tree", "position", "size", "digest"), height)
        levels.append(staged(growing.groupBy("tree", "block").applyInArrow(top, NODE), "merkle_level"))
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [level.where("size = 1").select("tree", "digest") for level in levels])


def paths_above(levels: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """For each block of leaves, the path from its top node to the dataset's root; `tops` has that of each tree's root."""
    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block, parent = block.sort_by("position"), above.to_pylist()[0]
        nodes = climb(block["digest"].to_pylist(), block["size"][0].as_py(), height)
        n = len(block)
        return pa.table({"tree": block["tree"], "position": block["position"], "subroot": pa.array([parent["subroot"]] * n, pa.string()),
                         "root": pa.array([parent["root"]] * n, pa.string()),
                         "path": pa.array([siblings(nodes, i) + parent["path"] for i in range(n)], pa.list_(pa.string()))})

    def with_roots(above: DataFrame | None, level: DataFrame) -> DataFrame:
        done = level.where("size = 1").select("tree").join(tops, "tree").select(F.col("tree").alias("tree"), F.lit(0).cast("long").alias("position"), "subroot", "root", "path")
        return done if above is None else above.union(done)

    above = None
    for level in reversed(levels[1:]):
        parents = with_roots(above, level).withColumnRenamed("position", "block")
        above = blocks_of(level, height).groupBy("tree", "block").cogroup(parents.groupBy("tree", "block")).applyInArrow(extend, PATH)
    return with_roots(above, levels[0])


def top_paths(upper: list[DataFrame], whole: DataFrame, height: int) -> DataFrame:
    """For each language's tree, its root and the path from there to the dataset's root."""
    def attach(block: pa.Table, parents: pa.Table) -> pa.Table:
        block, parent = block.sort_by("position"), parents.to_pylist()[0]
        nodes = climb(block["digest"].to_pylist(), block["size"][0].as_py(), height)
        return pa.table({"tree": block["lang"], "subroot": block["digest"], "root": [parent["root"]] * len(block),
                         "path": pa.array([siblings(nodes, i) + parent["path"] for i in range(len(block))], pa.list_(pa.string()))})

    above = paths_above(upper, whole, height).withColumnRenamed("position", "block")
    return staged(blocks_of(upper[0], height).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        attach, "tree string, subroot string, root string, path array<string>"), "merkle_tops")


def manifest(docs: DataFrame, tampered: Column, height: int = BLOCK_LEVELS) -> DataFrame:
    """Each row's leaf, roots and proof, and the root that its proof gives for the row as it is found.

    `tampered` marks rows found with one more in `n_chars`. Their `version` lists the new leaf and
    the copies of its ancestors up to the new root; other rows have no version.
    """
    found = F.when(tampered & F.col("n_chars").isNotNull(), leaf_digest(n_chars=F.col("n_chars").cast("decimal(20,0)") + 1))
    leaves = staged(docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                                leaf_digest().alias("digest"), found.alias("found")), "merkle_leaves")
    levels = grown(staged(numbered(leaves, "doc_id", "digest"), "merkle_leaves"), height)
    subroots = roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest")
    upper = grown(staged(numbered(subroots, "lang"), "merkle_subroots"), height)
    whole = roots(upper).select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                                F.array().cast("array<string>").alias("path"))

    def finish(block: pa.Table, above: pa.Table) -> pa.Table:
        block, parent = block.sort_by("position"), above.to_pylist()[0]
        leaf = block["digest"].to_pylist()
        nodes, onward = climb(leaf, block["size"][0].as_py(), height), "".join(step[1:] for step in parent["path"])
        proofs, folded, versions = [], [], []
        for i, new in enumerate(block["found"].to_pylist()):
            inside = siblings(nodes, i)
            version = copied(new or leaf[i], inside + parent["path"])
            proofs.append(digest("".join(step[1:] for step in inside) + onward))
            folded.append(version[-1])
            versions.append(version if new else None)
        return pa.table({"doc_id": block["doc_id"], "leaf": leaf, "subroot": [parent["subroot"]] * len(leaf), "root": [parent["root"]] * len(leaf),
                         "proof_sha256": proofs, "folded_root": folded, "version": pa.array(versions, pa.list_(pa.string()))})

    above = paths_above(levels, top_paths(upper, whole, height), height).withColumnRenamed("position", "block")
    return (blocks_of(levels[0], height).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(finish, PROOF)
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof, with one document in seven found tampered."""
    return manifest(table(spark, root, "documents"), in_split("doc_id", 7, 0)).drop("version")
