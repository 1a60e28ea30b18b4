"""Token ids in length-delimited, checksummed binary record files.

A file is a row of frames.  All numbers are little-endian:

    8 bytes  length of the payload
    4 bytes  masked CRC-32 of those 8 bytes
    payload  8 bytes key, then the ids as unsigned 16- or 32-bit integers
    4 bytes  masked CRC-32 of the payload

A checksum is masked (rotated by 15 bits plus a constant) so that a checksum
over data which holds checksums stays useful.  An index file beside each record
file lists the offset of every frame as unsigned 64-bit integers, for reads in
any order.  A manifest names the files of successful tasks only, so files of
lost or repeated attempts are never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.llm.chunk_encoder import library_encoder
from sparkrec.llm.text_arrays import text_blocks

HEADER_BYTES = 12
READ_BYTES = 4 << 20


def masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return ((((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked_crc(length), payload, masked_crc(payload)))


def read_frame(file) -> bytes | None:
    """The next payload of an open file, or None at its end; a damaged frame raises ValueError."""
    header = file.read(HEADER_BYTES)
    if not header:
        return None
    length = header[:8]
    if len(header) < HEADER_BYTES or masked_crc(length) != header[8:]:
        raise ValueError("damaged record length")
    size = int.from_bytes(length, "little")
    body = file.read(size + 4)
    if len(body) != size + 4 or masked_crc(body[:-4]) != body[-4:]:
        raise ValueError("damaged record payload")
    return body[:-4]


def read_record(record_file: str, index_file: str, number: int, id_type: str) -> tuple[int, np.ndarray]:
    """Key and ids of one record, found through the offset index."""
    fs, path = FileSystem.from_uri(index_file)
    with fs.open_input_file(path) as index:
        offset = int.from_bytes(index.read_at(8, 8 * number), "little")
    fs, path = FileSystem.from_uri(record_file)
    with fs.open_input_file(path) as file:
        file.seek(offset)
        payload = read_frame(file)
    return int.from_bytes(payload[:8], "little", signed=True), np.frombuffer(payload[8:], id_type)


def write_token_files(
    texts: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_type: str = "<u2", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode all texts and write them under ``folder`` in ascending order of the key.

    Returns the manifest, one row per file: ``first_key``, ``n_records``,
    ``n_tokens``, ``record_file`` and ``index_file``.  ``folder`` must be shared
    by all executors and readable by pyarrow.  ``id_type`` must hold every id.
    The key is a non-null 64-bit integer; rows that share one are ordered by text.
    A null or empty text is its end id alone; an empty table gives no file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file)
        name = os.path.join(folder, uuid.uuid4().hex)  # a repeated attempt never meets the files of the first
        fs, path = FileSystem.from_uri(name)
        out, first_key, offsets, position, tokens = None, None, [], 0, 0
        for batch in batches:
            for block in text_blocks(batch, "text"):
                if out is None:
                    fs.create_dir(os.path.dirname(path))
                    out = fs.open_output_stream(path + ".records", buffer_size=READ_BYTES)
                    first_key = block.column("key")[0].as_py()
                ids, lengths, _ = encoder.encode(block.column("text"))
                packed = np.insert(ids, np.cumsum(lengths), end_id).astype(id_type)
                ends = np.cumsum(lengths + 1).tolist()
                for k, start, end in zip(block.column("key").to_pylist(), [0, *ends], ends):
                    record = frame(k.to_bytes(8, "little", signed=True) + packed[start:end].tobytes())
                    out.write(record)
                    offsets.append(position)
                    position += len(record)
                tokens += len(packed)
        if out is not None:
            out.close()
            with fs.open_output_stream(path + ".index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            row = {"first_key": first_key, "n_records": len(offsets), "n_tokens": tokens, "record_file": name + ".records", "index_file": name + ".index"}
            yield pa.RecordBatch.from_pylist([row])

    manifest = os.path.join(folder, "manifest")
    (
        texts.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key", "text")
        .mapInArrow(run, "first_key bigint, n_records bigint, n_tokens bigint, record_file string, index_file string")
        .write.parquet(manifest)
    )
    return texts.sparkSession.read.parquet(manifest)


def read_token_files(spark: SparkSession, folder: str, id_type: str = "<u2") -> DataFrame:
    """Every record of the files in the manifest, checksums verified.

    Returns ``key``, ``start`` (ids of all records before it), ``n_tokens`` and
    ``ids`` (binary, little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = FileSystem.from_uri(row["record_file"])
                start, rows, held = row["start"], [], 0
                with fs.open_input_stream(path, buffer_size=READ_BYTES) as file:
                    while (payload := read_frame(file)) is not None:
                        ids = np.frombuffer(payload[8:], id_type).astype("<u4").tobytes()
                        key = int.from_bytes(payload[:8], "little", signed=True)
                        rows.append({"key": key, "start": start, "n_tokens": len(ids) // 4, "ids": ids})
                        start += len(ids) // 4
                        held += len(ids)
                        if held > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    files = spark.read.parquet(os.path.join(folder, "manifest"))
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("record_file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return files.repartition(max(1, files.count()), "record_file").mapInArrow(
        run, "key bigint, start bigint, n_tokens bigint, ids binary"
    )
