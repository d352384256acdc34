"""Balanced label propagation: documents with equal texts move to one shard, shard sizes stay even."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.shared import running_total, saved
from casebook.sources.tables import read_table

#: A group with more than this part of a shard is placed before the others, which fill the gaps.
LARGE = 1 / 8
BINS = 1024


def _by_shard(values: list[int], shard: Column) -> Column:
    """The value of each shard, of a short list."""
    return F.element_at(F.lit(values) if values else F.array(), (shard + 1).cast("int"))


def _fitting(n: int, room: list[int]) -> int | None:
    """The shard with the least room that still takes n rows."""
    return min((s for s, free in enumerate(room) if free >= n), key=room.__getitem__, default=None)


def _cut(key: int, n: int, room: list[int]) -> list[tuple]:
    """Pieces (key, first row, end, shard) of a group that no shard can take whole, as few as possible."""
    pieces, at = [], 0
    while at < n:
        s = _fitting(n - at, room)
        s = max(range(len(room)), key=room.__getitem__) if s is None else s
        rows = min(n - at, room[s])
        room[s] -= rows
        pieces.append((key, at, at + rows, s))
        at += rows
    return pieces


def _place_large(groups: DataFrame, least: int, room: list[int]) -> tuple[list, list, list]:
    """Shards for the groups of more than ``least`` rows, the largest first.

    Returns (key, shard) of whole groups, the pieces of those larger than a shard, and (key, rows)
    of those that found no room. There are at most shards / LARGE such groups.
    """
    whole, pieces, late, size = [], [], [], max(room)
    for r in groups.where(F.col("n") > least).orderBy(F.desc("n"), "key").collect():
        s = _fitting(r.n, room)
        if r.n > size:
            pieces += _cut(r.key, r.n, room)
        elif s is None:
            late.append((r.key, r.n))
        else:
            room[s] -= r.n
            whole.append((r.key, s))
    return whole, pieces, late


def _propagate(members: DataFrame, room: list[int], rounds: int) -> tuple[DataFrame, DataFrame]:
    """Move groups, round by round, to the shard that holds most of their documents and has room.

    ``members`` has a row (key, shard, n) for each group and shard. Of the groups that want a shard,
    those up to a bin of their hash move, so that the shard's quota holds. Returns (key, to) of the
    groups that moved and (key, n) of the others.
    """
    settled = []
    for _ in range(rounds):
        wanted = members.withColumn("score", F.when(_by_shard(room, F.col("shard")) > 0, F.col("n")).otherwise(0))
        wanted = wanted.groupBy("key").agg(F.max(F.struct("score", F.xxhash64("key", "shard").alias("tie"), "shard")).alias("best"), F.sum("n").alias("n"))
        wanted = wanted.select("key", "n", F.col("best.shard").alias("to"), F.pmod(F.xxhash64("key", F.lit(1)), F.lit(BINS)).alias("bin"))
        wanted = saved(wanted)
        incoming = {(r.to, r.bin): r.n for r in wanted.groupBy("to", "bin").agg(F.sum("n").alias("n")).collect()}
        limits = []
        for s, free in enumerate(room):
            sums = list(accumulate(incoming.get((s, b), 0) for b in range(BINS)))
            limits.append(sum(x <= free for x in sums))
            room[s] -= sums[limits[s] - 1] if limits[s] else 0
        moves = F.col("bin") < _by_shard(limits, F.col("to"))
        settled.append(wanted.where(moves).select("key", "to"))
        left = wanted.where(~moves).select("key", "n")
        if all(x == BINS for x in limits):
            break
        members = saved(members.join(left.select("key"), "key", "left_semi"))
    return reduce(DataFrame.unionByName, settled), left


def _fill(left: DataFrame, room: list[int]) -> tuple[DataFrame | None, list]:
    """Place groups (key, n) wherever they fit: (key, to), and (key, rows) of those that fit nowhere.

    Only the number of groups of each size is needed to choose shards, and a table has few sizes.
    What fits nowhere is fewer groups than there are shards, as their rows fit into the room left.
    """
    sizes = left.groupBy("n").agg(F.count("*").alias("groups")).orderBy(F.desc("n")).collect()
    if not sizes:
        return None, []
    runs = []
    for n, groups in sizes:
        at = 0
        while at < groups and (s := _fitting(n, room)) is not None:
            some = min(groups - at, room[s] // n)
            room[s] -= some * n
            runs.append((n, at, at + some, s))
            at += some
    numbered = running_total(left, ["n"], [F.xxhash64("key"), F.col("key")], F.lit(1), sum(r.groups for r in sizes), "number")
    runs = F.broadcast(left.sparkSession.createDataFrame(runs, "rows long, first long, end long, to int"))
    found = saved(numbered.join(runs, (F.col("n") == F.col("rows")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")), "left").select("key", "n", "to"))
    return found.where("to is not null").select("key", "to"), [(r.key, r.n) for r in found.where("to is null").orderBy(F.desc("n"), "key").collect()]


def assign_shards(documents: DataFrame, shards: int = 24, rounds: int = 4) -> DataFrame:
    """Put documents into shards whose counts differ by one at most, equal texts together.

    Every document starts in a shard that its id decides. Documents are linked when their texts
    are equal (null counts as empty). Linked documents move towards the shard of most of their
    neighbours while its quota lasts, and then to any shard that can take them all. Only a group
    that no shard can take is cut, into as few pieces as possible. Then single documents leave
    the shards that are too full.

    Returns doc_id, size (UTF-8 bytes plus 8), text_crc32, shard and slot (0, 1, ... within the
    shard). Repeated rows are placed one by one; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("key"), F.xxhash64("doc_id").alias("spread")))
    total = rows.count()
    want = [total // shards + (s < total % shards) for s in range(shards)]
    rows = rows.withColumn("start", F.pmod("spread", F.lit(shards)).cast("int"))

    groups = saved(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    room, least = list(want), max(1, int(want[-1] * LARGE))
    whole, pieces, late = _place_large(groups, least, room)
    small = groups.where(F.col("n") <= least)
    members = saved(rows.join(small.select("key"), "key", "left_semi").groupBy("key", F.col("start").alias("shard")).agg(F.count("*").alias("n")))
    homes, left = _propagate(members, room, rounds)
    filled, unfit = _fill(left, room)
    homes = homes if filled is None else homes.unionByName(filled)
    for key, n in late + unfit:
        pieces += _cut(key, n, room)

    spark = documents.sparkSession
    homes = homes.unionByName(spark.createDataFrame(whole, "key long, to int"))
    pieces = F.broadcast(spark.createDataFrame(pieces, "key long, first long, end long, to int"))
    cut = running_total(rows.join(pieces, "key", "left_semi"), ["key"], [F.col("spread"), F.col("doc_id")], F.lit(1), total, "number", per_bucket=2_000)
    cut = cut.join(pieces, "key").where("number >= first and number < end")
    placed = rows.join(pieces, "key", "left_anti").join(homes, "key", "left")
    columns = ["doc_id", "size", "text_crc32", "spread", F.coalesce("to", "start").alias("shard"), F.col("to").isNotNull().alias("linked")]
    placed = placed.select(*columns).unionByName(cut.select(*columns))
    # Linked documents take the first slots, so that single ones are those beyond the quota.
    half = F.shiftrightunsigned("spread", 1)
    placed = saved(placed.withColumn("order", F.when(F.col("linked"), half + F.lit(-(1 << 63))).otherwise(half)))
    counts = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    have = [counts.get(s, 0) for s in range(shards)]
    over = [0, *accumulate(max(0, h - w) for h, w in zip(have, want))]
    under = [0, *accumulate(max(0, w - h) for h, w in zip(have, want))]

    slots = running_total(placed, ["shard"], [F.col("order"), F.col("doc_id")], F.lit(1), total, "slot")
    moved = F.col("slot") - _by_shard(want, F.col("shard")) + _by_shard(over[:-1], F.col("shard"))
    slots = slots.withColumn("moved", F.when(F.col("slot") >= _by_shard(want, F.col("shard")), moved))
    to = reduce(lambda a, b: a + b, [(F.col("moved") >= F.lit(u)).cast("int") for u in under[1:-1]], F.lit(0)) if shards > 1 else F.lit(0)
    slots = slots.withColumn("to", F.when(F.col("moved").isNotNull(), to))
    return slots.select(
        "doc_id", "size", "text_crc32", F.coalesce("to", "shard").cast("int").alias("shard"),
        F.coalesce(F.col("moved") - _by_shard(under[:-1], F.col("to")) + _by_shard(have, F.col("to")), "slot").cast("long").alias("slot"))


def shards(spark: SparkSession, tables: str) -> DataFrame:
    """Place the whole corpus in 24 shards of equal counts."""
    out = assign_shards(read_table(spark, tables, "documents"))
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
