"""Mix document sources to target weights, exactly and without a central shuffle.

Each source has a target number of words. Its documents are put in a random order and cut into
blocks of about equal size, and it brings as many blocks to the mix as its target needs, going
through its documents up to three times. A splitting tree deals the blocks to output shards. At
each node, half of the shards get half of the blocks, and how many of each source is a draw
from the multivariate hypergeometric distribution. So every shard is a fair sample of the mix,
no block is used twice, and no source misses its target by more than part of a document.

All random choices are hashes of the seed and the row, so reruns agree. Null and empty texts
have size 0 and are never taken. Documents without a source form the last source. All steps
are DataFrame and SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeout.llm.frames import partitions, staged, table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
BLOCKS_PER_SHARD = 32


@dataclass(frozen=True)
class Mix:
    """One row per document, its copies' shards in `shards`, and the staged source targets."""

    documents: DataFrame
    sources: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Each source's size, number and target; the targets add up to the size of all sources.

    Sources weigh `weights` in turn, in code point order with null last. A target stops at three
    times its source's size, and what is over goes to the other sources by weight. With sources
    ordered by cap per weight, one is capped exactly if its cap is below its share of what the
    sources before it left.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (number % len(weights) + 1).cast("int"))
    table_ = total.select("source", "source_size", number.alias("source_no"), weight.alias("weight"),
                          (F.col("source_size") * MAX_REPEATS).cast("double").alias("cap"))
    by_cap = every.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = rest / F.sum("weight").over(after)
    leveled = table_.withColumn("level", level).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    share = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "source_no", "level"))).over(every)
    return leveled.select("source", "source_no", "source_size",
                          F.when(F.col("capped"), F.col("cap")).otherwise(share["level"] * F.col("weight")).alias("target"))


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) fixed by the hash of its inputs."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def running(keyed: DataFrame, slices: int) -> DataFrame:
    """The documents with `before`: the words ahead of each in its source's order by `key`.

    A source is cut into slices by the random key; slice totals give each slice's start and a
    window inside the slice gives the rest, so a source with most of the rows is many windows.
    """
    keyed = keyed.withColumn("slice", F.floor(F.col("key") * slices).cast("int"))
    totals = keyed.groupBy("source_no", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("source_no", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source_no", "slice").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, ["source_no", "slice"]).withColumn("before", F.col("start") + F.col("inside"))
            .drop("slice", "start", "inside"))


def permuted(sizes: DataFrame, sources: DataFrame, slices: int, seed: int) -> DataFrame:
    """The documents with their source's target, a random `key` and the words `before` them in its order."""
    keyed = (sizes.join(sources, sizes.source.eqNullSafe(sources.source)).drop("source")
             .withColumn("key", uniform(F.lit(seed), F.col("content"))))
    return running(keyed, slices)


def drawn(ordered: DataFrame, slices: int) -> DataFrame:
    """The documents with `copies`, how often the mix takes each, and `place`.

    A source is taken whole as often as its target allows, then its documents in random order up
    to the rest of the target. A document too long for what is left is passed over, and those
    behind it that still fit are taken in the same way, until none fits. `place` counts the words
    taken before a document in this last, partial pass and is null if that leaves it out.
    """
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ordered = staged(ordered.withColumn("full", full), "mix_order")
    gaps = ordered.groupBy("source_no").agg(F.first(F.col("target") - F.col("full") * F.col("source_size")).alias("gap"), F.lit(0).cast("long").alias("used"))
    fits = F.col("before") + F.col("size") <= F.col("gap")
    spare = ordered.where("size > 0").select("source_no", "row", "key", "size", "before").join(F.broadcast(gaps), "source_no")
    taken = None
    while True:
        spare = staged(spare.withColumn("fits", fits), "mix_spare")
        new = spare.where("fits").select("row", (F.col("used") + F.col("before")).alias("place"))
        taken = new if taken is None else taken.union(new)
        words = F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0))
        gaps = spare.groupBy("source_no").agg((F.first("gap") - words).alias("gap"), (F.first("used") + words).alias("used"))
        left = spare.where("not fits").select("source_no", "row", "key", "size").join(F.broadcast(gaps), "source_no").where("size <= gap")
        if left.isEmpty():
            break
        spare = running(left, slices)
    return (ordered.join(taken, "row", "left")
            .withColumn("copies", (F.col("full") + F.col("place").isNotNull().cast("int")).cast("int")).drop("full"))


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal each source's blocks to 2^levels shards; one row for each shard and source.

    A node is one row with its blocks by source. Going through all its blocks, each goes left with
    the probability (places left on the left) / (blocks left), which draws the left half's blocks
    by source from the multivariate hypergeometric distribution.
    """
    nodes = quotas.agg(F.lit(0).alias("node"), F.sort_array(F.collect_list(F.struct("source_no", "blocks"))).alias("quota"))

    def left_half(node: Column, quota: Column, level: int) -> Column:
        total = F.aggregate(quota, F.lit(0).cast("long"), lambda n, q: n + q["blocks"])
        kind = "array<struct<source_no:int,blocks:bigint>>"
        start = F.struct(F.floor(total / 2).alias("places"), total.alias("left"), F.array().cast(kind).alias("taken"))

        def one_source(state: Column, q: Column) -> Column:
            draws = F.when(q["blocks"] > 0, F.sequence(F.lit(1).cast("long"), q["blocks"])).otherwise(F.array().cast("array<bigint>"))
            drawn_ = F.aggregate(
                draws, F.lit(0).cast("long"),
                lambda n, i: n + (uniform(F.lit(seed), F.lit(level), node, q["source_no"], i) * (state["left"] - i + 1)
                                  < state["places"] - n).cast("long"))
            return F.struct((state["places"] - drawn_).alias("places"), (state["left"] - q["blocks"]).alias("left"),
                            F.concat(state["taken"], F.array(F.struct(q["source_no"].alias("source_no"), drawn_.alias("blocks")))).alias("taken"))

        return F.aggregate(quota, start, one_source)["taken"]

    for level in range(levels):
        nodes = nodes.withColumn("taken", left_half(F.col("node"), F.col("quota"), level))
        kept = F.zip_with("quota", "taken", lambda q, t: F.struct(
            q["source_no"].alias("source_no"), (q["blocks"] - t["blocks"]).alias("blocks")))
        nodes = nodes.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("taken").alias("quota")),
            F.struct((F.col("node") * 2 + 1).alias("node"), kept.alias("quota")))).alias("n")).select("n.*")
    return nodes.select(F.col("node").alias("shard"), F.explode("quota").alias("q")).select("shard", "q.source_no", "q.blocks")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 11, row: Column | None = None) -> Mix:
    """How often each document is taken and to which shards its copies go.

    `documents` has doc_id, row, size, source_size, target, copies and shards. `row` is a number
    of its own for each row, also for repeated ones; it can be given as a column of `docs`. The number of shards is the session's shuffle partitions, rounded up to a
    power of two.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = staged(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "source", "text").alias("content"),
                               (F.monotonically_increasing_id() if row is None else row).alias("row")), "mix_sizes")
    sources = staged(source_targets(sizes, weights), "mix_sources")
    slices = 16 * partitions(spark)
    chosen = staged(drawn(permuted(sizes, sources, slices, seed), slices), "mix_drawn")

    levels = max(0, partitions(spark) - 1).bit_length()
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    block = max(1, words // (BLOCKS_PER_SHARD << levels))
    quotas = sources.select("source_no", (F.floor(F.col("target") / block) + 1).cast("long").alias("blocks"))
    tree = staged(split_quotas(quotas, levels, seed), "mix_quotas")
    until = Window.partitionBy("source_no").orderBy("shard")
    dealt = (tree.withColumn("end", F.sum("blocks").over(until)).where("blocks > 0")
             .select("source_no", "shard", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1)).alias("block")))

    ahead = F.when(F.col("copy") == F.col("copies") - 1, F.coalesce("place", "before")).otherwise(F.col("before"))
    copies = (chosen.where("copies > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
              .withColumn("block", F.floor(F.least(F.col("copy") * F.col("source_size") + ahead, F.col("target")) / block)))
    shards = copies.join(dealt, ["source_no", "block"]).groupBy("row").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    kept = ["doc_id", "row", "size", "source_size", "target", "copies"]
    placed = chosen.where("copies > 0").join(shards, "row").select(*kept, "shards")
    unused = chosen.where("copies = 0").select(*kept, F.array().cast("array<int>").alias("shards"))
    return Mix(placed.unionByName(unused), sources)


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 11) -> DataFrame:
    """The documents of the mix, repeated as drawn, each shard's in random order."""
    numbered = staged(docs.select(F.struct([F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                                  F.monotonically_increasing_id().alias("row")), "mix_documents")
    mix = mix_sources(numbered.select("doc.*", F.col("row").alias("__row")), weights, seed, F.col("__row"))
    copies = numbered.join(mix.documents.where("copies > 0").select("row", "shards"), "row")
    return (copies.select("doc", "row", F.posexplode("shards").alias("copy", "shard"))
            .repartition(partitions(docs.sparkSession), "shard")
            .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "copy", "row")).select("doc.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    mix = mix_sources(table(spark, root, "documents"))
    return mix.documents.select("doc_id", "size", "source_size", "target",
                                (F.col("size") * F.col("copies")).alias("taken"), "shards")
