"""Token ids in length-delimited binary record files, with an offset index for shuffled reads.

A record is the payload's length (8 bytes, little-endian), the masked checksum of those bytes (4), the payload, and
the masked checksum of the payload (4). The payload is a document's ids, 2 or 4 bytes each, little-endian, by the
size of the vocabulary. The checksum is CRC-32, rotated right by 15 bits plus a constant, so that a
checksum stored inside a checksummed payload doesn't weaken it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.encoding import text_encoder
from tallyho.llm.scratch import text_or_empty

HEAD, TAIL = "<QI", "<I"
FRAME = struct.calcsize(HEAD) + struct.calcsize(TAIL)
INDEX = "doc_id long, file string, offset long, n_bytes long, id_bytes int, start_in_file long"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return struct.pack(HEAD, len(payload), masked(length)) + payload + struct.pack(TAIL, masked(payload))


def payload_at(source, offset: int, n_bytes: int) -> bytes:
    """Reads one record and checks both of its checksums."""
    source.seek(offset)
    record = source.read(FRAME + n_bytes)
    length, length_check = struct.unpack_from(HEAD, record)
    payload, (check,) = record[struct.calcsize(HEAD):-4], struct.unpack(TAIL, record[-4:])
    if length != n_bytes or length_check != masked(record[:8]) or check != masked(payload):
        raise ValueError(f"damaged record at byte {offset}")
    return payload


def _write(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.records"
        end = np.array([end_id], encoder.dtype).tobytes()
        offset = start = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                rows = []
                for ids in encoder.encode(batch.column("text")):
                    payload = ids.tobytes() + end
                    out.write(framed(payload))
                    rows.append((name, offset, len(payload), encoder.dtype.itemsize, start))
                    offset += FRAME + len(payload)
                    start += len(ids) + 1
                columns = list(zip(*rows)) or [[]] * 5
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    names=["doc_id", "file", "offset", "n_bytes", "id_bytes", "start_in_file"])
    return run


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encodes every text, appends ``end_id`` and writes records in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored, a null text counts as empty, rows
    without an id come first and rows that repeat an id are ordered by text. ``folder`` must be new and reachable by
    every executor. Files go to ``folder/records``, the index, as Parquet, to ``folder/index``. A repeated task writes a
    new file; the index names only those of the tasks that counted.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        _write(f"{folder}/records", tokenizer, end_id), INDEX).write.parquet(f"{folder}/index")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            ids = []
            for file, offset, n_bytes, id_bytes in zip(*(batch.column(c).to_pylist() for c in (
                    "file", "offset", "n_bytes", "id_bytes"))):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, store.open_input_file(f"{path}/{file}")
                ids.append(np.frombuffer(payload_at(source, offset, n_bytes), f"<u{id_bytes}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "ids"])
        if source:
            source.close()
    return run


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``doc_id``, ``start`` (ids of all records before it) and ``ids`` (4 bytes each, little-endian).

    The index may be filtered or shuffled in the same way for reads of chosen records. Damaged records raise an error.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("file").agg(
        F.min("doc_id").alias("least"), F.sum(F.expr("n_bytes div id_bytes")).alias("n_ids"))
    before = files.select("file", F.coalesce(F.sum("n_ids").over(
        Window.orderBy(F.asc_nulls_first("least"), "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    placed = index.join(before, "file").withColumn("start", F.col("before") + F.col("start_in_file"))
    return placed.repartitionByRange(max(1, files.count()), "file").sortWithinPartitions("file", "offset").select(
        "doc_id", "start", "file", "offset", "n_bytes", "id_bytes").mapInArrow(
        _read(f"{folder}/records"), "doc_id long, start long, ids binary")
