"""Uniform shuffle into shards of exact size, through a drawn communication matrix.

Rows are dealt into blocks by a hash. One table then says how many rows each block sends to each
target range, drawn so that every permutation of the rows is equally likely: splitting a set of
blocks in two splits each target's remaining capacity by a hypergeometric draw. Each block permutes
its rows locally and hands them out in that order; each target range permutes what it received.
No count has to be repaired afterwards, so shard sizes are exact and slots have no gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks are halved this often before the tree of splits is spread over tasks.
LEVELS_PER_TASK = 6
MIN_BLOCKS = 64


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _hypergeometric(total: Column, marked: Column, drawn: Column, seed: list[Column]) -> Column:
    """How many of `marked` rows are among `drawn` rows taken from `total`, without replacement.

    One pass over the support, 12 standard deviations each way: the next count is kept with
    probability weight / (weights so far), which picks each count with its exact share.
    """
    n, k, m = drawn.cast("double"), marked.cast("double"), total.cast("double")
    mean = F.when(m > 0, n * k / m).otherwise(F.lit(0.0))
    spread = F.when(m > 1, F.sqrt(mean * (1 - k / m) * (m - n) / (m - 1))).otherwise(F.lit(0.0))
    reach = 12 * spread + 24
    lowest = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - reach)).cast("long")
    highest = F.least(drawn, marked, F.ceil(mean + reach)).cast("long")

    def step(state: Column, i: Column) -> Column:
        seen = state["seen"] + state["weight"]
        x = i.cast("double")
        ratio = (k - x) * (n - x) / ((x + 1) * (m - k - n + x + 1))
        taken = _uniform(*seed, i) * seen < state["weight"]
        return F.struct(
            (state["weight"] * ratio).alias("weight"),
            seen.alias("seen"),
            F.when(taken, i).otherwise(state["pick"]).alias("pick"),
        )

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("seen"), lowest.alias("pick"))
    return F.aggregate(F.sequence(lowest, highest), start, step, lambda s: s["pick"])


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def _split_capacities(node: DataFrame, seed: int) -> DataFrame:
    """Halve each node: draw how much of every target's capacity the left half of its blocks fills."""
    half = (F.size("sizes") / 2).cast("int")
    node = node.select(
        "first", "room", F.slice("sizes", F.lit(1), half).alias("left_sizes"),
        F.slice("sizes", half + 1, half).alias("right_sizes"), _total("room").alias("rows"),
    ).select("*", _total("left_sizes").alias("left_rows"))

    def draw(state: Column, target: Column) -> Column:
        # what the previous target took is settled here, so each draw is evaluated once
        drawn = state["drawn"] - state["last"]
        taken = _hypergeometric(state["rows"], target["room"], drawn,
                                [F.lit(seed), F.col("first"), F.size("left_sizes"), target["at"]])
        return F.struct(
            taken.alias("last"), drawn.alias("drawn"), (state["rows"] - target["room"]).alias("rows"),
            F.array_append(state["taken"], state["last"]).alias("taken"),
        )

    start = F.struct(
        F.lit(0).cast("long").alias("last"), F.col("left_rows").alias("drawn"), F.col("rows"),
        F.array().cast("array<bigint>").alias("taken"),
    )
    targets = F.transform("room", lambda r, i: F.struct(r.alias("room"), i.alias("at")))
    left = F.aggregate(targets, start, draw, lambda s: F.slice(F.array_append(s["taken"], s["last"]), 2, F.size("room")))
    node = node.select("*", left.alias("left_room"))
    return node.select(F.inline(F.array(
        F.struct(F.col("first"), F.col("left_sizes").alias("sizes"), F.col("left_room").alias("room")),
        F.struct((F.col("first") + F.size("left_sizes")).alias("first"), F.col("right_sizes").alias("sizes"),
                 F.zip_with("room", "left_room", lambda a, b: a - b).alias("room")),
    )))


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0, rows_per_task: int = 1_000_000) -> DataFrame:
    """Deal all rows into shards 0 to n_shards - 1 in uniformly random order.

    Returns the input columns with `shard` and `slot` (position within the shard, from 0); columns
    of these names in the input are replaced. Shard sizes differ by one at most. The result depends
    on the rows and the seed only, not on how the input is split. Null values count as values,
    repeated rows are dealt one by one, and an empty input gives an empty result. Each task sorts
    about `rows_per_task` rows. Wide rows are best dealt by their key and joined back.
    """
    n_rows = rows.count()
    n_blocks = MIN_BLOCKS
    while n_blocks * rows_per_task < n_rows:
        n_blocks *= 2
    ranges = max(1, -(-n_rows // (n_shards * rows_per_task)))  # target ranges per shard

    def shard_size(shard: Column) -> Column:
        return F.lit(n_rows // n_shards) + (shard < n_rows % n_shards).cast("int")

    def range_start(target: Column) -> Column:
        size, part = shard_size(F.floor(target / ranges)), target % ranges
        return F.floor(size / ranges) * part + F.least(part, size % ranges)

    def range_size(target: Column) -> Column:
        size = shard_size(F.floor(target / ranges))
        return (F.floor(size / ranges) + (target % ranges < size % ranges).cast("int")).cast("long")

    packed = rows.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64(F.lit(seed), "row"))
    dealt = packed.withColumn("block", F.pmod("key", F.lit(n_blocks)).cast("int"))

    counts = dealt.groupBy("block").count()
    sizes = counts.agg(F.map_from_entries(F.collect_list(F.struct("block", "count"))).alias("found")).select(
        F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)),
                    lambda b: F.coalesce(F.element_at("found", b), F.lit(0).cast("long"))).alias("sizes"))
    matrix = sizes.select(
        F.lit(0).alias("first"), "sizes",
        F.transform(F.sequence(F.lit(0), F.lit(n_shards * ranges - 1)), range_size).alias("room"),
    )
    for level in range(n_blocks.bit_length() - 1):
        if level and level % LEVELS_PER_TASK == 0:
            matrix = matrix.repartition("first")
        matrix = _split_capacities(matrix, seed)
    # one ticket for each row that a block sends: its place in the block's order, and where it goes
    tickets = matrix.select(
        F.col("first").alias("block"),
        F.posexplode(F.flatten(F.transform("room", lambda c, i: F.array_repeat(i, c.cast("int"))))).alias("place", "target"),
    )

    in_block = Window.partitionBy("block").orderBy(F.xxhash64("key", F.lit(1)), "row")
    in_range = Window.partitionBy("target").orderBy(F.xxhash64("key", F.lit(2)), "row", "block", "place")
    placed = (
        dealt.withColumn("place", F.row_number().over(in_block) - 1)
        .join(tickets.hint("merge"), ["block", "place"])  # one ticket per row, too many to broadcast
        .withColumn("slot", F.row_number().over(in_range) - 1 + range_start(F.col("target")))
    )
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, F.floor(F.col("target") / ranges).cast("int").alias("shard"), F.col("slot").cast("long"))
