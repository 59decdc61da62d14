"""Token ids on disk as directly addressable codes.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of
every id, level 1 the next chunk of those ids that have one, and so on. A
level's continuation bitmap tells which of its ids go on, and its rank
directory holds the number of such ids before every 512th, so that the place of
an id on the next level is found with one look-up and one short bit count.
Frequent ids are small in most vocabularies and take one chunk; any id can be
read without decoding the ones before it.

The ids lie in segments, rows of an uncompressed Parquet table in ascending
order of the documents. A reader fetches only the columns of the levels.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radlens.llm.pretokens import assemble, split_pieces
from radlens.llm.tables import corpus_table, new_folder
from radlens.llm.words import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
RANK_BITS = 512
SEGMENT_BYTES = 8 << 20
KNOWN_PIECES = 400_000
SEGMENTS = ("part int, segment int, tokens long, ids array<long>, lengths array<long>, "
            "chunks array<binary>, continues array<binary>, ranks array<binary>")
_LEVELS = ("chunks", "continues", "ranks")


def split_codes(ids: np.ndarray) -> list[tuple[bytes, bytes, bytes]]:
    """Chunks, continuation bitmap and rank directory of every level."""
    levels, rest = [], np.asarray(ids, np.uint64)
    while True:
        more = rest > 255
        ones = np.add.reduceat(np.append(more, False).astype(np.uint32), np.arange(0, len(more) + 1, RANK_BITS))
        ranks = (np.cumsum(ones) - ones).astype(np.uint32)
        levels.append(((rest & np.uint64(255)).astype(np.uint8).tobytes(), np.packbits(more, bitorder="little").tobytes(), ranks.tobytes()))
        if not more.any():
            return levels
        rest = rest[more] >> np.uint64(8)


def join_codes(levels: list[tuple[bytes, bytes, bytes]]) -> np.ndarray:
    """All ids of the levels."""
    rest: np.ndarray | None = None
    for chunks, continues, _ in reversed(levels):
        values = np.frombuffer(chunks, np.uint8).astype(np.uint32)
        if rest is not None:
            more = np.unpackbits(np.frombuffer(continues, np.uint8), count=len(values), bitorder="little").astype(bool)
            values[more] |= rest << np.uint32(8)
        rest = values
    return rest


def token_at(levels: list[tuple[bytes, bytes, bytes]], place: int) -> int:
    """One id, from one chunk per level."""
    value = shift = 0
    for chunks, continues, ranks in levels:
        value |= chunks[place] << shift
        if not continues[place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_BITS
        before = int.from_bytes(continues[block * RANK_BITS // 8:place // 8 + 1], "little") & ((1 << place % RANK_BITS) - 1)
        place = int.from_bytes(ranks[4 * block:4 * block + 4], "little") + before.bit_count()
        shift += 8
    return value


@functools.cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer


@functools.cache
def _known_pieces(path: str) -> dict[bytes, list[int]]:
    """Ids of pieces that this worker has encoded before, emptied when it has grown large."""
    return {}


def encode_slice(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of some texts, each closed by the end id, and every text's number of ids.

    Byte-level BPE encodes the pieces of a text separately, so each distinct
    piece goes through the tokenizer once.
    """
    tokenizer, pieces = _tokenizer(path), split_pieces(data, offsets)
    known = _known_pieces(path)
    if len(known) > KNOWN_PIECES:
        known.clear()
    ends = np.cumsum(pieces.lengths)
    text = pieces.bytes_of(np.arange(len(ends)))
    asked = [text[e - n:e] for e, n in zip(ends.tolist(), pieces.lengths.tolist())]
    new = [p for p in asked if p not in known]
    for begin in range(0, len(new), 20_000):
        some = new[begin:begin + 20_000]
        found = tokenizer.encode_batch_fast([p.decode("utf-8") for p in some], add_special_tokens=False)
        known.update(zip(some, (e.ids for e in found)))
    codes = [known[p] for p in asked]
    counts = np.fromiter(map(len, codes), np.int64, len(codes))
    codes = np.fromiter(itertools.chain.from_iterable(codes), np.uint32, int(counts.sum()))
    ids, at = assemble(pieces.order, counts, codes, pieces.first)
    return np.insert(ids, at[1:], END_ID), np.diff(at) + 1


def _writer(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, end, data, offsets in slices(batch.column("text"), SEGMENT_BYTES):
                ids, lengths = encode_slice(data, offsets, path)
                levels = list(zip(*split_codes(ids)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([len(ids)], pa.int64()),
                     pa.array([batch.column("id").slice(start, end - start).to_pylist()], pa.list_(pa.int64())),
                     pa.array([lengths], pa.list_(pa.int64())), *(pa.array([x], pa.list_(pa.binary())) for x in levels)],
                    ["part", "segment", "tokens", "ids", "lengths", *_LEVELS])
                segment += 1
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text and write the ids to the new ``folder`` in ascending order of the record ids.

    A null or empty text has only the end id. Null record ids come first.
    """
    (docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_writer(tokenizer_file), SEGMENTS)
     .write.option("compression", "uncompressed").parquet(folder))


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids = join_codes(list(zip(*(batch.column(name)[row].as_py() for name in _LEVELS))))
            lengths = batch.column("lengths")[row].values.to_numpy()
            ends = np.cumsum(lengths)
            n = len(lengths)
            packed = [ids[e - k:e].tobytes() for e, k in zip(ends, lengths)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids")[row].values, batch.column("part").take(pa.array([row] * n)), batch.column("segment").take(pa.array([row] * n)),
                 pa.array(ends - lengths), pa.array(packed, pa.binary())],
                ["id", "part", "segment", "within", "tokens"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's ``id`` and ``tokens`` (little-endian unsigned 32-bit integers), with its place in the files."""
    return spark.read.parquet(folder).select("part", "segment", "ids", "lengths", *_LEVELS).mapInArrow(
        _reader, "id long, part int, segment int, within long, tokens binary")


def with_starts(spark: SparkSession, folder: str, records: DataFrame) -> DataFrame:
    """``records`` of :func:`read_tokens` with ``start``, the ids of all records before, in place of the place.

    Joins by segment, so drop or digest ``tokens`` first.
    """
    sizes = spark.read.parquet(folder).select("part", "segment", F.col("tokens").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(  # one row per written file
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select("part", "segment", (F.col("part_start") + F.coalesce(
        F.sum("n").over(before.partitionBy("part").orderBy("segment")), F.lit(0))).alias("segment_start"))
    return (records.join(starts, ["part", "segment"]).withColumn("start", F.col("segment_start") + F.col("within"))
            .drop("part", "segment", "within", "segment_start"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids and describe what the files hold."""
    target = new_folder(spark, "tokens")
    write_tokens(corpus_table(spark, folder, "documents"), target, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    digests = read_tokens(spark, target).select("id", "part", "segment", "within", F.expr("octet_length(tokens) div 4").alias("n_tokens"),
                                                F.crc32("tokens").alias("ids_crc32"))
    return with_starts(spark, target, digests).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
