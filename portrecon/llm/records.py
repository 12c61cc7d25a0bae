"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A data file is a row of frames: the payload's length (8 bytes), a masked
checksum of that length (4), the payload, a masked checksum of the payload (4),
all little-endian, with CRC-32C as in the TFRecord format. A payload is the
document's id (8 bytes, the smallest value for null) and its token ids, 2 bytes
each, or 4 where the vocabulary needs them. The index is a Parquet table with
one row per record: file, byte offset, document, number of ids and running start.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portrecon.llm.common import document_texts, in_slices, read, tokenizer_file
from portrecon.llm.tokens import encoder
from portrecon.session import run_folder

END = 0
NULL_ID = -(2**63)
_HEAD = np.dtype([("length", "<u8"), ("length_crc", "<u4")])
_INDEX = "shard int, file string, record long, byte_offset long, doc_id long, n_tokens long, id_bytes int"
_READ = "doc_id long, start long, n_tokens long, ids_crc32 long"
_BLOCK = 256


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32C (reflected polynomial 0x82F63B78): remainders of each byte 0 to 3 places on, and of each
    byte of a remainder a whole block on."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0x82F63B78), step >> 1)
    places = [step]
    for _ in range(3):
        places.append(step[places[-1] & 255] ^ (places[-1] >> 8))
    block = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    for _ in range(_BLOCK):
        block = step[block & 255] ^ (block >> 8)
    return np.stack(places), block


def masked_crc32c(payloads: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each payload (of 4 bytes or more), all computed side by side.

    Leading zeros don't change a remainder that starts at zero, so payloads are
    padded at the front to whole blocks; the usual start value is then the first
    four bytes inverted.
    """
    (t0, t1, t2, t3), on = _tables()
    sizes = np.fromiter(map(len, payloads), np.int64, len(payloads))
    blocks = -(-sizes // _BLOCK)
    ends = np.cumsum(blocks) * _BLOCK
    data = np.zeros(int(blocks.sum()) * _BLOCK, np.uint8)
    for payload, a, b in zip(payloads, (ends - sizes).tolist(), ends.tolist(), strict=True):
        data[a:b] = np.frombuffer(payload, np.uint8)
    for k in range(4):
        data[ends - sizes + k] ^= 255
    columns = np.ascontiguousarray(data.view("<u4").reshape(-1, _BLOCK // 4).T)
    crc = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        crc ^= column
        crc = t3[crc & 255] ^ t2[(crc >> 8) & 255] ^ t1[(crc >> 16) & 255] ^ t0[crc >> 24]
    whole, first = np.zeros(len(payloads), np.uint32), np.cumsum(blocks) - blocks
    order = np.argsort(-blocks, kind="stable")
    for k in range(int(blocks.max(initial=0))):
        order = order[blocks[order] > k]
        c = whole[order]
        whole[order] = on[0][c & 255] ^ on[1][(c >> 8) & 255] ^ on[2][(c >> 16) & 255] ^ on[3][c >> 24] \
            ^ crc[first[order] + k]
    whole ^= np.uint32(0xFFFFFFFF)
    return ((whole >> np.uint32(15)) | (whole << np.uint32(17))) + np.uint32(0xA282EAD8)


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if ":/" in folder else f"file://{os.path.abspath(folder)}")


def _frames(payloads: list[bytes]) -> list[bytes]:
    heads = np.zeros(len(payloads), _HEAD)
    heads["length"] = [len(p) for p in payloads]
    heads["length_crc"] = masked_crc32c([n.tobytes() for n in heads["length"]])
    tails = masked_crc32c(payloads).astype("<u4")
    return [h.tobytes() + p + t.tobytes() for h, p, t in zip(heads, payloads, tails, strict=True)]


def write_records(docs: DataFrame, folder: str, end_id: int = END, tokenizer: str | None = None,
                  special_as_text: bool = False) -> None:
    """Write every document's ids, ``end_id`` appended, in ascending doc_id order under ``folder``.

    Each task writes one file under a name of its own, and only files that the
    index names count, so a repeated task never doubles records. Null texts
    count as empty, null ids come first, and repeated rows are all written.
    """
    path = tokenizer_file(tokenizer)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard = encoder(path, special_as_text), TaskContext.get().partitionId()
        kind = np.dtype("<u2" if words.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        name, out, record, at = f"{shard:06d}-{uuid.uuid4().hex}.records", None, 0, 0
        files, base = _filesystem(folder)
        for batch in batches:
            doc_ids = [NULL_ID if i is None else i for i in batch.column(0).to_pylist()]
            for first, texts in in_slices(batch.column(1).to_pylist()):
                ids, bounds = words.encode(texts)
                own = doc_ids[first:first + len(texts)]
                payloads = [np.int64(d).tobytes() + np.append(ids[a:b], np.uint32(end_id)).astype(kind).tobytes()
                            for d, a, b in zip(own, bounds, bounds[1:], strict=False)]
                frames = _frames(payloads)
                out = out or files.open_output_stream(f"{base}/data/{name}")
                out.write(b"".join(frames))
                sizes = np.array([len(f) for f in frames])
                n = len(own)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard] * n, pa.int32()), "file": [name] * n,
                    "record": np.arange(record, record + n), "byte_offset": at + np.cumsum(sizes) - sizes,
                    "doc_id": pa.array(own, pa.int64()), "n_tokens": np.diff(bounds) + 1,
                    "id_bytes": pa.array([kind.itemsize] * n, pa.int32())})
                record, at = record + n, at + int(sizes.sum())
        if out:
            out.close()

    files, base = _filesystem(folder)
    files.create_dir(f"{base}/data", recursive=True)
    texts = document_texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records back, file by file, checking every length and checksum.

    Returns each document's id, the number of ids before it, its own number of
    ids and their CRC-32 as little-endian 32-bit integers.
    """
    import zlib

    shards = spark.read.schema(_INDEX).parquet(f"{folder}/index").groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("n"), F.max("id_bytes").alias("id_bytes"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")  # one row per file
    shards = shards.select("shard", "file", before.alias("start"), "id_bytes")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _filesystem(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            start, kind = row["start"], f"<u{row['id_bytes']}"
            with files.open_input_stream(f"{base}/data/{row['file']}", buffer_size=1 << 20) as data:
                while payloads := _next_payloads(data):
                    ids = [np.frombuffer(p, kind, offset=8).astype("<u4") for p in payloads]
                    owners = [int(np.frombuffer(p, "<i8", 1)[0]) for p in payloads]
                    sizes = np.array([len(x) for x in ids], np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([None if o == NULL_ID else o for o in owners], pa.int64()),
                        "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
                        "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())})
                    start += int(sizes.sum())

    # The rows are tiny, the files aren't: a fixed number of tasks keeps adaptive execution from reading them all in one.
    return shards.repartitionById(tasks, F.col("shard")).mapInArrow(load, _READ)


def _next_payloads(data: pa.NativeFile, size: int = 4_000_000) -> list[bytes]:
    """The next payloads of about ``size`` bytes; fails on a damaged frame."""
    heads, payloads, tails, got = [], [], [], 0
    while got < size and (head := data.read(_HEAD.itemsize)):
        heads.append(np.frombuffer(head, _HEAD)[0])
        payloads.append(data.read(int(heads[-1]["length"])))
        tails.append(data.read(4))
        got += len(payloads[-1])
    if payloads:
        lengths = masked_crc32c([h["length"].tobytes() for h in heads])
        if (lengths != [h["length_crc"] for h in heads]).any() or \
                (masked_crc32c(payloads) != np.frombuffer(b"".join(tails), "<u4")).any():
            raise ValueError("damaged record: a checksum differs")
    return payloads


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the whole documents table as token records and returns what reading them back gives."""
    out = run_folder(spark, "token-records")
    write_records(read(spark, folder, "documents"), out)
    return read_records(spark, out)
