"""Balanced shards through a fixed number of virtual slots.

Rows are hashed into thousands of slots by their text alone, so copies of a text
meet in one slot whatever the corpus or the number of shards.  A versioned map
names the shard of every slot.  Only the bytes per slot decide the map, and
editing it moves whole slots: those that fit their shard's fair share stay, the
others go one by one, largest first, to the shard with the fewest bytes.  A text
whose copies cannot fit in one shard is cut into pieces by row, which the map
places one by one.  Everything is DataFrame code.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.sources.fs import exists, list_names

SLOTS = 4096
#: Pieces of a text that is too large for a shard, and of a slot when its rows are numbered.
TEXT_PIECES, SLOT_PIECES = 256, 16
#: What the map places: a slot as a whole (``cut`` is -1) or one piece of a text in it.
UNIT = ["virtual_slot", "cut"]


def place_rows(texts: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Place of every row: key, size (UTF-8 bytes plus 1), text_crc32, virtual_slot, cut and piece.

    A null text has size 1 and the checksum of an empty one.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = texts.select(
        F.col(key).alias("key"), (F.octet_length(content) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(content, "utf-8")).alias("text_crc32"), F.xxhash64(content).alias("text_hash"),
    )
    total = rows.agg(F.sum("size").alias("total"))
    # Fewer texts than shards can pass this limit.
    large = (
        rows.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies"))
        .crossJoin(F.broadcast(total))
        .where((F.col("bytes") * shards > F.col("total")) & (F.col("copies") > 1))
        .select("text_hash", F.lit(True).alias("is_large"))
    )
    piece = F.pmod(F.xxhash64("key"), F.when(F.col("is_large"), TEXT_PIECES).otherwise(SLOT_PIECES)).cast("int")
    return rows.join(F.broadcast(large), "text_hash", "left").select(
        "key", "size", "text_crc32", F.pmod("text_hash", F.lit(slots)).cast("int").alias("virtual_slot"),
        F.when(F.col("is_large"), piece).otherwise(-1).alias("cut"), piece.alias("piece"),
    )


def edit_map(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the map: virtual_slot, cut, shard.

    ``slot_bytes`` has virtual_slot, cut and bytes; ``current`` is the map to edit,
    or None to assign every slot anew.
    """
    if current is None:
        placed = slot_bytes.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = slot_bytes.join(F.broadcast(current.select(*UNIT, "shard")), UNIT, "left")
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), *UNIT))
    fair = F.sum("bytes").over(Window.partitionBy()) / shards  # a few thousand rows
    stays = (F.col("shard") < shards) & (F.col("filled") <= F.col("fair"))
    slots = F.sort_array(F.collect_list(F.struct("bytes", *UNIT, F.when(stays, F.col("shard")).alias("shard"))), asc=False)
    listed = placed.withColumn("filled", filled).withColumn("fair", fair).agg(slots.alias("slots"))
    loads = (
        f"transform(sequence(0, {shards - 1}), s -> aggregate(slots, 0L, (sum, x) -> sum + if(x.shard = s, x.bytes, 0L)))"
    )
    emptiest = "int(array_position(a.loads, array_min(a.loads)) - 1)"
    step = f"""(a, x) -> named_struct(
        'loads', transform(a.loads, (l, s) -> l + if(s = {emptiest}, x.bytes, 0L)),
        'moved', concat(a.moved, array(named_struct('virtual_slot', x.virtual_slot, 'cut', x.cut, 'shard', {emptiest}))))"""
    start = f"named_struct('loads', {loads}, 'moved', cast(array() as array<struct<virtual_slot: int, cut: int, shard: int>>))"
    moved = F.expr(f"aggregate(filter(slots, x -> x.shard is null), {start}, {step}).moved")
    stayed = F.expr(
        "transform(filter(slots, x -> x.shard is not null), x -> named_struct('virtual_slot', x.virtual_slot, 'cut', x.cut, 'shard', x.shard))"
    )
    return listed.select(F.explode(F.concat(stayed, moved)).alias("x")).select("x.*")


def next_map(slot_bytes: DataFrame, shards: int, folder: str) -> DataFrame:
    """Edit the newest map stored in ``folder``, store the result as the next version and return it.

    No stored version is ever replaced, and one whose writing was cut short is passed over.
    """
    spark = slot_bytes.sparkSession
    versions = sorted(int(name.removeprefix("version=")) for name in list_names(spark, folder) if name.startswith("version="))
    whole = [v for v in versions if exists(spark, f"{folder}/version={v}/_SUCCESS")]
    current = spark.read.parquet(f"{folder}/version={whole[-1]}") if whole else None
    path = f"{folder}/version={versions[-1] + 1 if versions else 0}"
    edit_map(slot_bytes, shards, current).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def shard_rows(
    texts: DataFrame, folder: str, shards: int = 16, key: str = "doc_id", text: str = "text", slots: int = SLOTS, maps: str | None = None,
) -> DataFrame:
    """Shard of every row, near equal in bytes.

    Returns the key, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and
    ``position`` (gapless from 0 in each shard).  Equal texts share a shard unless
    one cannot hold them all.  Null texts and keys, repeated rows and empty tables
    are placed like any others; other columns are left out.  ``folder`` takes the
    placed rows and must be shared.  ``maps`` is the lasting folder of the map's
    versions: its newest one is edited, so most rows keep their shard when the
    corpus or the number of shards grows.  Without it the map starts anew.
    """
    spark = texts.sparkSession
    place_rows(texts, shards, key, text, slots).write.parquet(os.path.join(folder, "rows"))
    rows = spark.read.parquet(os.path.join(folder, "rows"))
    pieces = rows.groupBy(*UNIT, "piece").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    slot_map = next_map(pieces.groupBy(*UNIT).agg(F.sum("bytes").alias("bytes")), shards, maps or os.path.join(folder, "map"))
    before = Window.partitionBy("shard").orderBy(*UNIT, "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.join(F.broadcast(slot_map), UNIT).select(
        *UNIT, "piece", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")
    )
    place = F.row_number().over(Window.partitionBy(*UNIT, "piece").orderBy("key", "text_crc32", "size"))
    return rows.withColumn("place", place).join(F.broadcast(starts), [*UNIT, "piece"]).select(
        F.col("key").alias(key), "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("place") - 1).alias("position")
    )
