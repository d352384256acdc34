"""Mix sources to target weights by a low-discrepancy schedule of equal blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.shared import running_total, saved
from casebook.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"


def van_der_corput(index: Column) -> Column:
    """The bits of an index mirrored at the binary point: evenly spread points in [0, 1)."""
    x = index
    for step, mask in ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F), (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF), (32, 0x00000000FFFFFFFF)):
        m = F.lit(mask)
        x = F.shiftrightunsigned(x, step).bitwiseAND(m).bitwiseOR(F.shiftleft(x.bitwiseAND(m), step))
    return F.shiftrightunsigned(x, 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, most_repeats: float) -> DataFrame:
    """Each source's target: shares by weight, none above ``most_repeats`` times its size.

    ``sizes`` has source and source_size. Sources in code point order, null last, take the weights
    in turn. Raising one common level per weight until the total is reached gives the same targets
    as sharing the excess again and again.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_turn = F.element_at(F.lit(list(weights)), (F.col("number") % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("number", F.row_number().over(order) - 1).withColumn("weight", by_turn.cast("double"))
    rows = rows.withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
    everything = Window.partitionBy()
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(total_share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / weight_left)
    reached = F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level"))
    rows = rows.withColumn("level", F.coalesce(F.max(reached).over(everything), F.lit(float("inf"))))
    return rows.select("source", "number", "source_size", F.least(F.col("level") * F.col("weight"), F.col("cap")).alias("target"))


def schedule(sources: DataFrame, block: int, most_repeats: int) -> DataFrame:
    """Slots in training order: (slot, number, rank, block, pass) with the source's own block to read.

    Points of a low-discrepancy sequence fall through the cumulative targets, so any run of slots
    has nearly the target mix. A source's ranked slots walk through its blocks, again from the
    start when all are used. A grid of cells joins points to sources of any number.
    """
    spark = sources.sparkSession
    sources = sources.where("source_size > 0").withColumn("need", F.col("target") / block)
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    sources = saved(sources.withColumn("high", F.sum("need").over(upto)))
    total = sources.agg(F.max("high").alias("high"), F.count("*").alias("n")).first()
    slots, cells = max(1, round(total.high or 0)), 4 * max(1, total.n)
    shares = sources.select("number", "source_size", ((F.col("high") - F.col("need")) / F.lit(total.high or 1.0)).alias("low"), (F.col("high") / F.lit(total.high or 1.0)).alias("high"))
    last = F.lit(cells - 1).cast("long")
    shares = shares.withColumn("high", F.when(F.col("number") == F.max("number").over(Window.partitionBy()), F.lit(2.0)).otherwise(F.col("high")))
    grid = shares.withColumn("cell", F.explode(F.sequence(F.least(F.floor(F.col("low") * cells), last), F.least(F.floor(F.col("high") * cells), last))))
    points = spark.range(slots).select(F.col("id").alias("slot"), van_der_corput(F.col("id")).alias("point")).withColumn("cell", F.floor(F.col("point") * cells))
    hits = points.join(grid, "cell").where("low <= point and point < high").select("slot", "number", "source_size")
    spread = (F.col("slot") - F.lit(slots // 2)) * F.lit((1 << 64) // (slots + 1) if slots > 1 else 0)
    ranked = running_total(hits.withColumn("spread", spread), ["number"], [F.col("spread")], F.lit(1), slots, "rank")
    blocks = F.ceil(F.col("source_size") / block)
    ranked = ranked.select("slot", "number", "rank", (F.col("rank") % blocks).alias("block"), F.floor(F.col("rank") / blocks).alias("pass"))
    return ranked.where(F.col("pass") < most_repeats)


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total_share: float = 1.5, most_repeats: int = 2, block: int = 64) -> DataFrame:
    """How many words the mix takes of each document.

    A document's size is its number of words; null has none. Each source's documents are laid end
    to end in an order that a hash of doc_id decides, and cut into blocks of ``block`` words. The
    schedule takes blocks until sources reach their targets, within a few blocks.

    Returns doc_id, source, size, source_size, target and taken. Null is a source of its own.
    Repeated rows are counted one by one; an empty table gives no rows.
    """
    rows = saved(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")))
    total = rows.count()
    sources = saved(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, most_repeats))
    slots = schedule(sources, block, most_repeats)
    takes = slots.groupBy("number", "block").agg(F.count("*").alias("times"))

    named = rows.join(F.broadcast(sources) if sources.count() < 100_000 else sources, rows["source"].eqNullSafe(sources["source"])).select(rows["*"], "number", "source_size", "target")
    full = named.where("size > 0").withColumn("spread", F.xxhash64("doc_id", F.lit(17)))
    laid = running_total(full, ["number"], [F.col("spread"), F.col("doc_id"), F.col("size")], F.col("size"), total, "begin").drop("spread")
    pieces = laid.withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))))
    words = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block) - F.greatest(F.col("begin"), F.col("block") * block)
    keys = ["doc_id", "source", "size", "source_size", "target"]
    taken = pieces.withColumn("words", words).join(takes, ["number", "block"], "left").groupBy(*keys, "number", "begin").agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).cast("long").alias("taken"))
    return taken.select(*keys, "taken").unionByName(named.where("size = 0").select(*keys, F.lit(0).cast("long").alias("taken")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, to the nearest whole time: never, once or twice.

    Documents without words weigh nothing and stay.
    """
    times = mix_sources(documents).groupBy("doc_id").agg(F.coalesce(F.round(F.sum("taken") / F.when(F.sum("size") > 0, F.sum("size"))), F.lit(1)).cast("int").alias("times"))
    whole = documents.select(F.struct("*").alias("row"))  # its columns can have any names
    taken = whole.join(times, F.col("row.doc_id").eqNullSafe(F.col("doc_id"))).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words taken of each document in a mix of 150% of the corpus, by source weights 5, 2 and 1."""
    return mix_sources(read_table(spark, tables, "documents")).drop("source")
