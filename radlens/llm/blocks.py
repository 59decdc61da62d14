"""Blocks of texts that ask questions about the whole corpus.

Some operators need a corpus-wide fact about every distinct word or n-gram of a
text: its number of occurrences, or its encoding. Moving each occurrence to the
fact and back would shuffle the corpus several times. Here texts travel in
compressed blocks of some megabytes; a block sends each distinct key once,
packed with others of the same bucket, and gets the answers back in the same
order. Every task holds one block, or one bucket of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlens.llm.words import slices

BLOCK_BYTES = 5 << 20
PACKED = "block long, ids array<long>, lengths array<long>, size long, texts binary"
QUESTIONS = "bucket int, block long, part binary"
_CODEC = "zstd"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, end, data, offsets in slices(batch.column("text"), BLOCK_BYTES):
            ids = batch.column("id").slice(start, end - start)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.diff(offsets)], pa.list_(pa.int64())), pa.array([len(data)], pa.int64()),
                 pa.array([squeeze(data.tobytes())], pa.binary())],
                ["block", "ids", "lengths", "size", "texts"])
            number += 1


def squeeze(data: bytes) -> bytes:
    """Compressed bytes, with their length in front."""
    return len(data).to_bytes(8, "little") + pa.Codec(_CODEC, 6).compress(data, asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.Codec(_CODEC).decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def pack_numbers(*arrays: np.ndarray) -> bytes:
    """Unsigned 64-bit arrays, compressed byte plane by byte plane."""
    return squeeze(np.array([len(arrays), *map(len, arrays)], np.uint64).tobytes() + b"".join(
        np.ascontiguousarray(a, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes() for a in arrays))


def unpack_numbers(data: bytes) -> list[np.ndarray]:
    data = unsqueeze(data)
    count = int.from_bytes(data[:8], "little")
    sizes = np.frombuffer(data, np.uint64, count, 8).astype(int)
    ends = 8 + 8 * count + np.cumsum(sizes) * 8
    return [np.ascontiguousarray(np.frombuffer(data, np.uint8, n * 8, e - n * 8).reshape(8, n).T).view(np.uint64).ravel()
            for n, e in zip(sizes, ends)]


def bucket_count(frame: DataFrame) -> int:
    """Buckets of keys: as many as shuffle partitions, which grow with the data, and 64 at least."""
    return max(64, int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def pack_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """All texts in blocks, spread by block; a null text counts as empty."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.mapInArrow(_pack, PACKED).repartition("block")


def texts_of(table: pa.Table | pa.RecordBatch, row: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids, text bytes and text offsets of a packed block."""
    lengths = table.column("lengths")[row].values.to_numpy()
    data = np.frombuffer(unsqueeze(table.column("texts")[row].as_py()), np.uint8)
    return table.column("ids")[row].values, data, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def ask(blocks: DataFrame, buckets: int, questions: Callable[[np.ndarray, np.ndarray, pa.Array, int], Iterator[tuple[int, bytes]]],
        answer: Callable[[list[bytes]], list[bytes]],
        finish: Callable[[pa.Array, np.ndarray, np.ndarray, int, dict[int, bytes]], pa.Table], schema: str) -> DataFrame:
    """Run ``finish`` on every block with the answers to its questions.

    ``questions(data, offsets, ids, buckets)`` yields a block's keys packed by
    bucket; ``answer`` gets the packs that all blocks sent to a bucket and returns
    one pack of answers for each; ``finish(ids, data, offsets, buckets,
    answers)`` gets the answers by bucket.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, data, offsets = texts_of(batch, row)
                block = batch.column("block")[row].as_py()
                for bucket, part in questions(data, offsets, ids, buckets):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([bucket], pa.int32()), pa.array([block], pa.int64()), pa.array([part], pa.binary())],
                        ["bucket", "block", "part"])

    def reply(table: pa.Table) -> pa.Table:
        answers = answer(table.column("part").to_pylist())
        return pa.table({"bucket": table.column("bucket"), "block": table.column("block"), "part": pa.array(answers, pa.binary())})

    def close(left: pa.Table, right: pa.Table) -> pa.Table:
        got = dict(zip(right.column("bucket").to_pylist(), right.column("part").to_pylist()))
        return finish(*texts_of(left, 0), buckets, got)

    replies = blocks.mapInArrow(send, QUESTIONS).groupBy("bucket").applyInArrow(reply, QUESTIONS)
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(close, schema)
