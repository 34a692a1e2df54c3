"""Stable placement of documents on shards by a permutation-filled table.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns, each claiming its next free slot, until
the table is full, so each holds the same number of slots to within one.  A
document's key is hashed to a slot, and the slot names the shard.  When a
shard is added or removed, few slots change hands, and few documents move.

The table has ``slots`` rows whatever the data hold.  It is broadcast, so a
placement is one lookup and moves no row.

Defined results: a document without a key is placed by its text; rows with
equal keys share a shard.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import free_name, materialise

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the one that claimed it."""
    if slots < 3 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be an odd prime")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need different names, and no more than there are slots")
    # A prime size makes every step visit all slots.
    place = [zlib.crc32(name.encode()) % slots for name in shards]
    step = [zlib.crc32(b"step " + name.encode()) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard) for every slot of the filled table."""
    owners = F.from_json(F.lit(json.dumps([shards[i] for i in fill_table(shards, slots)])), "array<string>")
    return materialise(spark.range(1).select(F.posexplode(owners).alias("slot", "shard")))


def place_documents(
    docs: DataFrame, shards: list[str], id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS
) -> DataFrame:
    """``docs`` with the columns slot and shard (with underscores in front where
    ``docs`` has columns of that name)."""
    slot, shard = free_name(docs, "slot"), free_name(docs, "shard")
    table = slot_table(docs.sparkSession, shards, slots).toDF(slot, shard)
    key = F.coalesce(F.col(id_column).cast("string"), F.col(text_column), F.lit(""))
    return (
        docs.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
        .join(F.broadcast(table), slot)
        .select(*docs.columns, slot, shard)
    )


def write_shards(docs: DataFrame, shards: list[str], path: str, tasks_per_shard: int = 4, **options) -> None:
    """Write ``docs`` to one folder per shard below ``path``, which must not
    exist yet.  ``tasks_per_shard`` tasks write a shard's files."""
    placed = place_documents(docs, shards, **options)
    shard = placed.columns[-1]
    spread = F.pmod(F.xxhash64(placed.columns[-2]), F.lit(tasks_per_shard))
    placed.repartition(len(shards) * tasks_per_shard, F.col(shard), spread).drop(placed.columns[-2]).write.partitionBy(
        shard
    ).parquet(path)
