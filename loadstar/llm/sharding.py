"""Place documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over a prime number of slots, and
the shards take turns claiming their next free slot. Slots are shared out
evenly, and adding or removing a shard moves few of them. A document's slot is
the hash of its id, so a hot source spreads over all shards. Null ids share
one slot, and rows that repeat an id stay together.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.tables import read_table
from loadstar.session import work_folder

SLOTS = 65537
PARTS = 4
RECORDS_PER_FILE = 100_000
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))


def lookup_table(shards: tuple[str, ...], slots: int = SLOTS) -> list[str]:
    """The shard of every slot; ``slots`` must be a prime above the number of shards."""
    if not shards:
        raise ValueError("no shards")
    seeds = [hashlib.sha256(s.encode()).digest() for s in shards]
    start = [int.from_bytes(d[:8], "big") % slots for d in seeds]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in seeds]
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for i, shard in enumerate(shards[:free] if free < len(shards) else shards):
            while table[start[i]] is not None:
                start[i] = (start[i] + step[i]) % slots
            table[start[i]] = shard
            free -= 1
    return table


def _free_names(docs: DataFrame, *taken: str) -> DataFrame:
    """Append ``_given`` to the names of columns that clash with ``taken``, as often as it needs."""
    used = {c.lower() for c in docs.columns}
    for column in docs.columns:
        if column.lower() in taken:
            name = column
            while name.lower() in used:
                name += "_given"
            used.add(name.lower())
            docs = docs.withColumnRenamed(column, name)
    return docs


def assign_shards(docs: DataFrame, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Add the columns slot and shard; the broadcast table has ``slots`` rows at any corpus size.

    Columns of these names that the documents bring along are kept as slot_given and shard_given.
    """
    table = docs.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, slots))), "slot long, shard string")
    placed = _free_names(docs, "slot", "shard").withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def write_shards(docs: DataFrame, path: str, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS,
                 records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write whole documents to one folder per shard; large shards are written by several tasks, in several files."""
    part = F.pmod(F.xxhash64("slot", "doc_id"), F.lit(PARTS))
    (assign_shards(docs, shards, slots).repartition("shard", part)
     .write.partitionBy("shard").option("maxRecordsPerFile", records_per_file).parquet(path))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents by shard and read them back."""
    docs = read_table(spark, base_dir, "documents")
    path = work_folder(spark, "shards")
    write_shards(docs, path)
    return spark.read.schema(assign_shards(docs).schema).parquet(path)
