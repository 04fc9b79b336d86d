"""Sharding with a consistent-hash ring, virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring of hash slots, and a key
belongs to the first point at or after its own slot.  No shard takes more than
its capacity: keys that find their shard full continue clockwise to the next
point whose shard has room.  Balance is therefore guaranteed, and a key leaves
its home shard only when that shard is full.

Which keys overflow depends only on how many keys lie on each arc of the ring, so
the placement is worked out on a table with one row per arc, whose size is set
by the number of virtual nodes and not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Hash slots of the ring; also the number of independent groups in which keys are ranked.
RING_SLOTS = 65536


def ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """The ring as (arc, shard, first_slot, last_slot), arcs numbered clockwise from 0."""
    points = (
        spark.range(shards * virtual_nodes)
        .select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("replica"))
        .withColumn("slot", F.pmod(F.xxhash64(F.lit("node"), "shard", "replica"), F.lit(RING_SLOTS)).cast("int"))
        .groupBy("slot")
        .agg(F.min("shard").alias("shard"))
    )
    clockwise = Window.orderBy("slot")
    return points.select(
        (F.row_number().over(clockwise) - 1).alias("arc"),
        "shard",
        (F.coalesce(F.lag("slot").over(clockwise), F.lit(-1)) + 1).alias("first_slot"),
        F.col("slot").alias("last_slot"),
    )


def slot_arcs(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """For each of the ring's slots the arc that it lies on; slots past the last point wrap to arc 0."""
    covered = nodes.select("arc", F.explode(F.sequence("first_slot", "last_slot")).alias("slot"))
    every = spark.range(RING_SLOTS).select(F.col("id").cast("int").alias("slot"))
    return every.join(F.broadcast(covered), "slot", "left").select("slot", F.coalesce("arc", F.lit(0)).alias("arc"))


def place_arcs(nodes: DataFrame, arc_counts: DataFrame, shards: int, load_factor: float) -> DataFrame:
    """Where the keys of each arc go: (arc, shard, arc_from, arc_to, shard_from).

    Keys ``arc_from`` to ``arc_to - 1`` of the arc fill the shard from slot
    ``shard_from`` on.  Keys whose own shard has room are placed first, in ring
    order; the others then continue clockwise, again in ring order.
    """
    total = arc_counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    counted = (
        nodes.join(arc_counts, "arc", "left")
        .crossJoin(F.broadcast(total))
        .withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
        .withColumn(
            "capacity",
            F.expr(f"greatest(cast(floor(total * {load_factor} / {shards}) as bigint), total div {shards})")
            + F.expr(f"if(shard < total % {shards}, 1, 0)"),
        )
    )
    earlier = Window.partitionBy("shard").orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    home = counted.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn(
        "own", F.greatest(F.lit(0), F.least("n", F.col("capacity") - F.col("before")))
    )
    # One row for the whole ring: its shards clockwise, the room left in each shard, and the arcs with keys over.
    whole = home.agg(
        F.expr("transform(array_sort(collect_list(struct(arc, shard))), x -> x.shard)").alias("clockwise"),
        F.expr("array_sort(collect_list(if(n > own, struct(arc, n - own as over), null)))").alias("overflow"),
    ).crossJoin(
        home.groupBy("shard")
        .agg((F.max("capacity") - F.sum("own")).alias("room"))
        .agg(F.expr("map_from_entries(collect_list(struct(shard, room)))").alias("room"))
    )
    moved = whole.selectExpr(
        """
        explode(aggregate(
          overflow,
          struct(room, cast(array() as array<struct<arc:int,shard:int,n:bigint>>) as placed),
          (state, x) -> aggregate(
            array_distinct(slice(concat(clockwise, clockwise), x.arc + 1, size(clockwise))),
            struct(state.room as room, state.placed as placed, x.over as over),
            (s, shard) -> if(s.over > 0 and s.room[shard] > 0,
              struct(
                map_from_entries(transform(map_entries(s.room), e ->
                  struct(e.key, if(e.key = shard, e.value - least(s.over, s.room[shard]), e.value)))) as room,
                concat(s.placed, array(struct(x.arc as arc, shard as shard, least(s.over, s.room[shard]) as n))) as placed,
                s.over - least(s.over, s.room[shard]) as over),
              s),
            s -> struct(s.room as room, s.placed as placed)),
          state -> state.placed)) as p
        """
    ).selectExpr("p.arc", "p.shard", "p.n", "1 as turn")
    placed = home.filter("own > 0").selectExpr("arc", "shard", "own as n", "0 as turn").unionByName(moved)
    within_arc = Window.partitionBy("arc").orderBy("turn", F.col("shard")).rowsBetween(Window.unboundedPreceding, 0)
    within_shard = Window.partitionBy("shard").orderBy("turn", "arc").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "arc",
        "shard",
        (F.sum("n").over(within_arc) - F.col("n")).alias("arc_from"),
        F.sum("n").over(within_arc).alias("arc_to"),
        (F.sum("n").over(within_shard) - F.col("n")).alias("shard_from"),
    )


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    virtual_nodes: int = 64,
    load_factor: float = 1.0,
) -> DataFrame:
    """Give every row a shard from 0 to ``shards - 1`` and a gapless slot in it.

    With ``load_factor`` 1 the row counts of any two shards differ by one at most;
    a larger factor leaves room in the shards, and fewer keys leave their home.
    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text,
    none for a null, plus 1), ``text_crc32`` (0 for null and empty texts),
    ``shard`` and ``slot``.  Rows without an id share one ring slot; repeated rows
    are placed one by one.  Other columns are ignored.
    """
    if shards < 1 or virtual_nodes < 1 or load_factor < 1:
        raise ValueError("shards, virtual_nodes and load_factor must be at least 1")
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.col(id_col).cast("long")
    ring_slot = F.pmod(F.xxhash64(F.lit("key"), key), F.lit(RING_SLOTS)).cast("int")
    nodes = ring(spark, shards, virtual_nodes).checkpoint()
    # One row per ring slot, whatever the data: its arc and the keys on earlier slots of that arc.
    slots = slot_arcs(spark, nodes).join(docs.select(ring_slot.alias("slot")).groupBy("slot").agg(F.count("*").alias("n")), "slot")
    before = Window.partitionBy("arc").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).checkpoint()
    places = place_arcs(nodes, slots.groupBy("arc").agg(F.sum("n").alias("n")), shards, load_factor)
    rows = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        ring_slot.alias("ring_slot"),
    )
    in_slot = Window.partitionBy("ring_slot").orderBy("doc_id", "text_crc32", "size")
    ranked = (
        rows.withColumn("rank", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(slots.select(F.col("slot").alias("ring_slot"), "arc", "earlier")), "ring_slot")
        .withColumn("rank", F.col("rank") + F.col("earlier"))
    )
    here = (F.col("rank") >= F.col("arc_from")) & (F.col("rank") < F.col("arc_to"))
    return ranked.join(F.broadcast(places), "arc").filter(here).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("shard_from") + F.col("rank") - F.col("arc_from")).alias("slot"),
    )
