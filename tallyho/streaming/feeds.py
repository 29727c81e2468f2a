"""Stream sources and the small storage conventions the streaming jobs share."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyho.sources.tables import table_path


def _single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one Parquet file rather than a folder of them."""
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("://")[-1])


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder of files, or one file) with the files' own schema.

    A file stream watches a folder, so a single file is streamed through its folder with a name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _single_file(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table of a table folder."""
    return parquet_stream(spark, table_path(folder, name), max_files_per_trigger)


COMMITS = "batch_id bigint, attempt string"
PARTS = "batches bigint, part bigint"
PART_BATCHES = 50  # a merged table is written out whole again after this many batches


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's rows to the table at ``path``, once.

    Every attempt writes to a partition of its own and counts only from the moment its one-row commit file is in
    place. A stop at any earlier point leaves rows that no reader takes, and the replayed batch writes all of
    its rows again; a batch that has its commit is skipped. So nothing is lost, doubled, replaced or deleted.
    """
    spark = batch.sparkSession
    if not _read_or_empty(spark, f"{path}/commits/batch_id={batch_id}", "attempt string").isEmpty():
        return
    attempt = uuid.uuid4().hex
    batch.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)}).write.mode(
        "append").partitionBy("batch_id", "attempt").parquet(f"{path}/rows")
    spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.mode("append").partitionBy(
        "batch_id").parquet(f"{path}/commits")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all finished batches with their ``batch_id``. ``schema`` names the columns, so no rows are needed."""
    rows = _read_or_empty(spark, f"{path}/rows", f"{schema}, {COMMITS}")
    return rows.join(_read_or_empty(spark, f"{path}/commits", COMMITS), ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From a change log read by ``read_batches``, each key's record of the latest batch."""
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), "batch_id")
    return changes.groupBy(*keys).agg(latest.alias("_r")).select(*keys, *[F.col(f"_r.{v}") for v in values])


def _last_part(spark: SparkSession, path: str) -> int:
    return _read_or_empty(spark, f"{path}/parts", PARTS).agg(F.coalesce(F.max("part"), F.lit(0))).first()[0]


def _read_part(spark: SparkSession, path: str, schema: str, keys: Sequence[str], part: int) -> DataFrame:
    before = read_batches(spark, f"{path}/{part}/before", schema).withColumn("batch_id", F.lit(-1).cast("bigint"))
    return latest_per_key(read_batches(spark, f"{path}/{part}/changes", schema).unionByName(before), keys)


def merge_batch(batch: DataFrame, path: str, batch_id: int, schema: str, keys: Sequence[str]) -> None:
    """Merge a micro-batch into the table at ``path``: its records take the place of earlier ones with equal ``keys``.

    Every ``PART_BATCHES`` batches a new part begins with the whole table as it then stands. Later batches and readers
    need that part alone, so their work depends on the size of the table and not on the length of its history. A
    batch replayed after a stop changes nothing, as in ``write_batch``.
    """
    spark, part = batch.sparkSession, batch_id // PART_BATCHES
    if part and _read_or_empty(spark, f"{path}/parts/part={part}", "batches bigint").isEmpty():
        write_batch(_read_part(spark, path, schema, keys, _last_part(spark, path)), f"{path}/{part}/before", 0)
        spark.createDataFrame([(batch_id, part)], PARTS).coalesce(1).write.mode("append").partitionBy("part").parquet(
            f"{path}/parts")
    write_batch(batch, f"{path}/{part}/changes", batch_id)


def read_merged(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The table kept by ``merge_batch``: one record per key."""
    return _read_part(spark, path, schema, keys, _last_part(spark, path))


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the source allows), then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of the JVM heap.

    The de-duplicating jobs remember every key they have seen, so on large feeds their state outgrows the
    heap. The provider is recorded in a query's checkpoint, so call this before a query's first start.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
