"""Sharding: spread rows evenly over shards while keeping linked rows together.

Balanced label propagation. Linked rows (here: equal texts) start where an even
deal puts them. In each round a group's rows are drawn to the shard that already
holds most of the group and still has room for some of the others, and move there
up to that room. Groups move in cells, the rows that share a group and a hash, so a
group of a third of all rows stays a few hundred small cells. At the end, unlinked
rows fill what is left, which makes the shard sizes differ by one row at most.

Built-in expressions only. Rows with a null link key are linked to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import numbered, stored

# Cells that a large group has on each shard at first; smaller cells fill a shard further.
CELLS = 8


def _quotas(total: int, shards: int) -> list[int]:
    return [total // shards + (s < total % shards) for s in range(shards)]


def _per_shard(values: list[int]) -> Column:
    """The value for the row's shard, from a list with one entry per shard."""
    return F.element_at(F.array(*[F.lit(int(v)).cast("long") for v in values]), F.col("shard") + 1)


def propagate(cells: DataFrame, quotas: list[int], rounds: int) -> DataFrame:
    """Move cells (link, home, n, shard) towards the shards of their group; returns the last state."""
    for _ in range(rounds):
        load = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [q - load.get(s, 0) for s, q in enumerate(quotas)]
        votes = cells.groupBy("link", "shard").agg(F.sum("n").alias("votes"), F.min("n").alias("least"))
        # More of the group wins; a hash settles ties, so that they don't favour any shard.
        spot = F.struct("votes", F.xxhash64("link", "shard").alias("tie"), "shard", "least", _per_shard(room).alias("room"))
        spots = votes.groupBy("link").agg(F.collect_list(spot).alias("spots")).where(F.size("spots") > 1)
        # A cell moves only where more of its group comes together, so none goes back and forth.
        gains = lambda to, n, votes: to["votes"] + n > votes
        # A shard without room for any cell that would come is no target, however much of the group it holds.
        comes = lambda to, s: (s["shard"] != to["shard"]) & (s["least"] <= to["room"]) & gains(to, s["least"], s["votes"])
        targets = F.reverse(F.array_sort(F.filter("spots", lambda to: F.exists("spots", lambda s: comes(to, s)))))
        targets = spots.select("link", targets.alias("targets")).where(F.size("targets") > 0)
        total = lambda parts: F.aggregate(parts, F.lit(0).cast("long"), lambda n, part: n + part["room"])
        upto = lambda to, k: F.struct(to.alias("to"), total(F.slice("targets", 1, k + 1)).alias("upto"))
        targets = targets.select("link", F.transform("targets", upto).alias("targets"))
        # A group's smallest parts go first, so that it leaves shards; what the first target can't hold goes to the next.
        queue = Window.partitionBy("link").orderBy("votes", "shard", "home").rowsBetween(Window.unboundedPreceding, 0)
        wants = cells.join(votes.select("link", "shard", "votes"), ["link", "shard"]).withColumn("queue", F.sum("n").over(queue))
        wants = wants.join(targets, "link", "left").withColumn("best", F.get(F.filter("targets", lambda t: t["upto"] >= F.col("queue")), F.lit(0))["to"])
        to = F.col("best")
        moves = (to["shard"] != F.col("shard")) & (F.col("n") <= to["room"]) & gains(to, F.col("n"), F.col("votes"))
        moves = F.coalesce(moves, F.lit(False)).alias("moves")
        wants = stored(wants.select("link", "home", "n", "shard", "votes", to["shard"].alias("target"), moves), "shard-moves")
        movers = wants.where("moves").withColumn("lane", F.pmod(F.xxhash64("link"), F.lit(64)))
        # Room is given out by running totals: first over the lanes of a shard, then within a lane.
        lanes = movers.groupBy("target", "lane").agg(F.sum("n").alias("lane_n"))
        earlier = Window.partitionBy("target").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
        lanes = lanes.select("target", "lane", F.coalesce(F.sum("lane_n").over(earlier), F.lit(0)).alias("before"))
        within = Window.partitionBy("target", "lane").orderBy("link", "votes", "shard", "home").rowsBetween(Window.unboundedPreceding, 0)
        granted = (
            movers.withColumn("upto", F.sum("n").over(within))
            .join(lanes, ["target", "lane"])
            .withColumn("room", F.element_at(F.array(*[F.lit(int(r)).cast("long") for r in room]), F.col("target") + 1))
            .where(F.col("before") + F.col("upto") <= F.col("room"))
            .select("link", "home", F.col("target").alias("granted"))
        )
        moved = wants.join(granted, ["link", "home"], "left")
        cells = stored(
            moved.select("link", "home", "n", F.coalesce("granted", "shard").alias("shard"), F.col("granted").isNotNull().alias("moved")),
            "shard-cells",
        )
        if cells.where("moved").isEmpty():
            break
        cells = cells.drop("moved")
    return cells.select("link", "home", "n", "shard")


def assign_shards(rows: DataFrame, link_col: str, shards: int, rounds: int = 12) -> DataFrame:
    """Shard and slot of every row: (row, shard, slot), ``row`` holding all columns of ``rows``.

    Shard sizes differ by one row at most; slots number each shard's rows from 0
    without gaps. Repeated rows are placed one by one. An empty table gives an
    empty result. ``rows`` travels through every step, so leave long texts out of it.
    """
    keyed = rows.select(F.monotonically_increasing_id().alias("row_id"), F.col(link_col).alias("link"), F.struct("*").alias("row"))
    keyed = stored(keyed, "shard-rows")
    quotas = _quotas(keyed.count(), shards)
    home = F.pmod(F.xxhash64("row_id"), F.lit(shards * CELLS)).cast("int")
    sizes = keyed.where("link is not null").groupBy("link", home.alias("home")).agg(F.count(F.lit(1)).alias("n"))
    sizes = stored(sizes, "shard-groups")
    linked = sizes.groupBy("link").agg(F.sum("n").alias("group_n")).where("group_n > 1").select("link")
    cells = stored(sizes.join(linked, "link", "left_semi").withColumn("shard", F.col("home") % shards), "shard-cells")
    cells = propagate(cells, quotas, rounds)

    placed = keyed.withColumn("home", home).join(cells.select("link", "home", "shard"), ["link", "home"], "left")
    placed = stored(placed.select("row_id", "row", F.coalesce("shard", F.lit(-1)).alias("wish")), "shard-wishes")
    ranked = stored(numbered(placed, ["wish"], ["row_id"], "at"), "shard-ranks")
    # Rows beyond a shard's quota join the unlinked ones, and these fill the room that is left.
    load = {r["wish"]: r["n"] for r in ranked.groupBy("wish").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = [min(load.get(s, 0), q) for s, q in enumerate(quotas)]
    quota = F.element_at(F.array(*[F.lit(q).cast("long") for q in quotas]), F.greatest(F.col("wish"), F.lit(0)) + 1)
    stays = (F.col("wish") >= 0) & (F.col("at") < quota)
    settled = ranked.where(stays).select("row", F.col("wish").alias("shard"), F.col("at").alias("slot"))
    free = numbered(stored(ranked.where(~stays).select("row_id", "row"), "shard-free"), [], ["row_id"], "at")
    starts = [sum(q - k for q, k in zip(quotas[:s], kept[:s])) for s in range(shards)]
    shard = sum((F.when(F.col("at") >= start, 1).otherwise(0) for start in starts[1:]), F.lit(0))
    filled = free.withColumn("shard", shard.cast("int")).select(
        "row", "shard", (F.col("at") - _per_shard(starts) + _per_shard(kept)).alias("slot")
    )
    return settled.unionByName(filled)


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Place every document in one of ``shards`` shards, equal texts together where there is room.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has no bytes and is
    linked to nothing. Counts per shard differ by one at most (law "rows"), so a
    place depends on the whole table and adding a shard needs a new run:
    ``grown_shard`` is null.
    """
    text = F.col("text")
    facts = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.unhex(F.md5(text.cast("binary")))).alias("link"),
    )
    return assign_shards(facts, "link", shards).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
