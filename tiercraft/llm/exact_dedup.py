"""Finds documents with the same text while they arrive, and keeps one of each.

A stream reads the documents' files.  Its state holds, for each digest of a
text, how many documents have it and which comes first: that document's id and
its place (file and row).  The state lies on disk, in RocksDB, and never
expires.  So a later run on the same folder reads only files that are new to it.

Equal digests alone prove nothing.  Texts that share a digest are therefore
compared as a whole, and are told apart should they differ.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm.shared_tables import save
from tiercraft.session import new_workspace

_STATE = "spark.sql.streaming.stateStore"
#: State on disk.  Its many small stores reserve no space ahead, and a batch writes only what it changed.
STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.allowFAllocate": "false",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
}
#: A group is hot if it holds more than one in this many of all documents, so there are never more hot groups.
HOT_GROUPS = 10_000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(docs: DataFrame, key: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    """The text with single spaces, its digest, and the document's place; places sort by id, rows without one last."""
    content = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+", " ")
    place = F.struct(F.col(key).isNull().alias("no_id"), F.col(key).alias("id"),
                     F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(content.alias("content"), place.alias("place")).withColumn("digest", digest(F.col("content")))


def _groups(docs: DataFrame, by: str) -> DataFrame:
    return docs.groupBy(by).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))


def update_groups(docs: DataFrame, work: str) -> None:
    """Runs the stream ``docs`` until it has read all there is; changed groups go to ``work/groups``."""
    def store(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{work}/groups")

    conf = docs.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        conf.set(name, value)
    try:
        query = (_groups(docs, "digest").writeStream.outputMode("update").foreachBatch(store)
                 .option("checkpointLocation", f"{work}/state").trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    query.awaitTermination()


def _with_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` with the group of their digest, if it is in ``groups``; hot groups are never shuffled to one task."""
    hot = groups.where(F.col("size") * HOT_GROUPS > docs.count()).select("digest", F.struct("first", "size").alias("hot"))
    others = groups.select(F.col("digest").alias("shared"), F.struct("first", "size").alias("other"))
    # Documents of hot groups need no further partner, so they spread over all tasks.
    spread = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.concat_ws("/", "digest", "place.file", "place.row"))
    found = docs.join(F.broadcast(hot), "digest", "left").withColumn("shared", spread).join(others, "shared", "left")
    return found.select("digest", "place", F.coalesce("hot", "other").alias("group"))


def find_copies(spark: SparkSession, source: str, work: str, key: str = "doc_id", text: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Every document of the Parquet files at ``source``, with the one that stays of those with its text.

    Columns: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.  Texts
    are equal if they are identical once each run of white space is one space; null
    counts as empty.  The smallest id stays.  A row without an id stays only if all
    rows of its group lack one, and of repeated rows one stays.  An empty table gives
    no rows.

    ``work`` is a folder on shared storage.  Given the same folder again, the stream
    goes on from where it stopped.
    """
    rows = spark.read.parquet(source)
    # Old file times must not keep a file from being read.
    arriving = spark.readStream.schema(rows.schema).option("maxFileAge", "36500d").parquet(source)
    update_groups(_located(arriving, key, text, digest), work)
    repeated = spark.read.parquet(f"{work}/groups").where("size > 1")
    groups = repeated.groupBy("digest").agg(F.max_by(F.struct("first", "size"), "batch").alias("g")).select("digest", "g.*")

    docs = _located(rows, key, text, digest)
    # The smallest and the largest text of a digest are the same bytes only if all of them are.
    compared = docs.groupBy("digest").agg(F.min("content").alias("low"), F.max("content").alias("high"))
    differing = save(compared.where("low != high").select("digest"), "differing-texts")
    if not differing.isEmpty():
        # Such texts are grouped by all their bytes.
        differs = differing.withColumn("differs", F.lit(True))
        whole = F.when(F.col("differs"), F.concat("digest", F.lit(" "), "content")).otherwise(F.col("digest"))
        docs = docs.join(differs, "digest", "left").withColumn("digest", whole)
        apart = _groups(docs.where("differs"), "digest").where("size > 1")
        groups = groups.join(differing, "digest", "left_anti").unionByName(apart)
    found = _with_group(docs.select("digest", "place"), save(groups, "equal-texts"))
    first = F.coalesce("group.first", "place")
    return found.select(
        F.col("place.id").alias(key), first["id"].alias("keep_id"), F.coalesce("group.size", F.lit(1)).alias("group_size"),
        (first == F.col("place")).alias("kept"), F.substring_index("digest", " ", 1).alias("digest"))


def find_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the first one that has the same text, and how many have it."""
    # The table may be one file or a folder of files.
    found = find_copies(spark, f"{data_dir}/documents.parquet*", new_workspace(spark, "exact-dedup"))
    return found.withColumnRenamed("digest", "text_sha256")
