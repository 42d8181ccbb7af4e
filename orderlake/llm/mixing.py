"""Order documents so that sources appear in target proportions all along.

Each source's documents are cut into blocks, and every block takes a slot of
one sequence.  The sources are the leaves of a binary tree whose nodes have the
weight of their leaves.  Every node divides its slots between its two branches:
after N slots the left one, with a share a of the weight, has had a * N of
them, rounded.  So the slot of a source's block follows from its number alone,
level by level up to the root: no sequence is kept, nothing repeats, and no
rounding adds up over time.

A division is off by half a slot at most, of which a source bears its share of
the branch.  Branches about double in weight from level to level, so a source
stays within two blocks of its exact share at every slot, whatever the number
of sources, as long as all sources have blocks left.

Documents are numbered within their source by a range partitioning by source
and hash, which spreads a source that holds most documents over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orderlake.llm.tables import read_table, stored
from orderlake.session import shuffle_partitions

BLOCK_DOCS = 16    # documents of one source that stay together
FLATTEN = 0.7      # default target: share of documents to this power, which favours small sources
WEIGHT_BITS = 50   # weights are whole parts of about 2 ** WEIGHT_BITS
LEVELS = WEIGHT_BITS + 2


def target_weights(docs: DataFrame, flatten: float = FLATTEN) -> DataFrame:
    """``source, weight``: each source's share of documents, flattened by a power below 1."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(flatten)).alias("weight"))


def share_paths(weights: DataFrame) -> DataFrame:
    """``source, path``: the branches from each source up to the root of the tree.

    A branch has its weight ``part``, the weight ``whole`` of the node it
    belongs to, and ``right``, 1 or 0.  The sources lie side by side on a line
    by weight, and the binary digits of their middles are their ways down the
    tree.  Sources whose weight is null or not above 0 are left out.
    """
    given = weights.groupBy("source").agg(F.sum("weight").alias("weight")).filter(F.col("weight") > 0)
    total = given.agg(F.sum("weight").alias("total"))
    parts = given.crossJoin(F.broadcast(total)).select(  # one row
        "source", F.greatest(F.lit(1), F.round(F.col("weight") / F.col("total") * 2**WEIGHT_BITS)).cast("long").alias("part"))
    # one row per source
    line = Window.orderBy(F.desc("part"), "source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = parts.withColumn("middle", 2 * F.sum("part").over(line) - F.col("part"))
    nodes = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")).withColumn(
        "node", F.expr(f"shiftright(middle, {LEVELS} - level)"))
    wholes = nodes.withColumn("whole", F.sum("part").over(Window.partitionBy("level", "node"))).groupBy("source", "middle").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("level", "whole"))), lambda x: x["whole"]).alias("wholes"))
    # a node with a single branch leaves all slots to it
    return wholes.select("source", F.expr(f"""filter(transform(sequence({LEVELS}, 1, -1), level -> struct(
        wholes[level] as part, wholes[level - 1] as whole, shiftright(middle, {LEVELS} - level) & 1 as right)),
        branch -> branch.part < branch.whole)""").alias("path"))


def block_slot(path: Column, block: Column) -> Column:
    """The slot of a source's block; both are numbered from 0."""
    def above(number: Column, branch: Column) -> Column:
        # the first slot of the node after which the branch has had more than ``number`` slots
        wide = ((2 * number + 1).cast("decimal(18,0)") * branch["whole"].cast("decimal(18,0)")
                + (branch["right"] - 1).cast("decimal(1,0)"))
        return F.call_function("div", wide, (2 * branch["part"]).cast("decimal(18,0)"))

    return F.aggregate(path, block.cast("long"), above)


def schedule(weights: DataFrame, period: int) -> DataFrame:
    """The first ``period`` slots while no source has run out: ``source, block, slot``."""
    root = F.coalesce(F.element_at("path", -1)["whole"], F.lit(1))
    own = F.coalesce(F.element_at("path", 1)["part"], F.lit(1))
    blocks = F.sequence(F.lit(0).cast("long"), F.ceil(own / root * period) + 2)
    return (share_paths(weights).select("source", "path", F.explode(blocks).alias("block"))
            .select("source", "block", block_slot(F.col("path"), F.col("block")).alias("slot"))
            .filter(F.col("slot") < period))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_docs: int = BLOCK_DOCS,
                seed: int = 7) -> DataFrame:
    """Add ``mix_position`` to every document: reading in its order gives the target mixture.

    ``weights(source, weight)`` are relative; by default they follow the
    sources' sizes.  Within a source the order is by a hash of the id.  Every
    row keeps its place once, repeated rows too; a null source is a source of
    its own.  Once a source has run out, its slots stay empty and the others
    go on.  Sources without a weight above 0 come last.  All columns are kept but
    one that is called ``mix_position`` already.
    """
    docs = docs.drop("mix_position")
    weights = target_weights(docs) if weights is None else weights
    parts = shuffle_partitions(docs.sparkSession)
    order = F.struct("source", F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    rows = stored(docs.withColumn("__order", order).repartitionByRange(parts, "__order")
                  .sortWithinPartitions("__order").drop("__order")
                  .withColumn("__row", F.monotonically_increasing_id())
                  .withColumn("__part", F.spark_partition_id()))
    # rows of a source lie side by side: its first row in each part, and how many come in earlier parts
    runs = rows.groupBy("source", "__part").agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = F.expr("coalesce(sum(__n) over (partition by source order by __part "
                     "rows between unbounded preceding and 1 preceding), 0)")
    runs = runs.select(F.col("source").alias("__source"), F.col("__part").alias("__run"),
                       (earlier - F.col("__first")).alias("__shift"))
    paths = share_paths(weights).select(F.col("source").alias("__of"), F.col("path").alias("__path"))
    numbered = (rows.join(F.broadcast(runs), rows["source"].eqNullSafe(runs["__source"])
                          & (rows["__part"] == runs["__run"]))  # a few rows per partition
                .withColumn("__number", F.col("__row") + F.col("__shift"))
                .join(F.broadcast(paths), F.col("source").eqNullSafe(F.col("__of")), "left"))  # one row per source
    slot = block_slot(F.col("__path"), F.floor(F.col("__number") / block_docs))
    position = slot * block_docs + F.pmod("__number", F.lit(block_docs))
    return numbered.select(*docs.columns, F.coalesce(position, F.lit(2**62) + F.col("__row")).alias("mix_position"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in the training mixture."""
    return mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Whole documents in the order of the mixture: files and rows follow ``mix_position``."""
    mixed = mix_sources(docs, weights)
    return (mixed.repartitionByRange(shuffle_partitions(docs.sparkSession), "mix_position")
            .sortWithinPartitions("mix_position"))
