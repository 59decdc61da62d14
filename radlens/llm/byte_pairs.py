"""Byte-level BPE encoding through one corpus-wide shuffle of distinct words.

Texts are split into pieces that BPE encodes separately. Each block of texts
sends every distinct piece once to the piece's bucket, where each distinct
piece of the whole corpus is encoded once; the ids go back to the blocks, which
put them in the places of their pieces. Decoding looks ids up in the table of
token bytes, which is as large as the vocabulary.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from radlens.llm.blocks import ask, bucket_count, pack_texts, squeeze, unsqueeze
from radlens.llm.pretokens import assemble, split_pieces
from radlens.llm.tables import corpus_table
from radlens.llm.words import gather_runs

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_folder() -> str:
    """The folder with tokenizer files that ``TOKENIZER_DIR`` names on every machine."""
    return os.environ["TOKENIZER_DIR"]


@functools.cache
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@functools.cache
def _token_bytes(ranks_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens one after another, and each token's start and length."""
    encoding = _encoding(ranks_file)
    tokens = {encoding.encode_single_token(t): t for t in encoding.token_byte_values()}
    table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    lengths = np.array([len(t) for t in table])
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum(lengths) - lengths, lengths


def _numbers_and_bytes(numbers: np.ndarray, data: bytes) -> bytes:
    return squeeze(len(numbers).to_bytes(8, "little") + numbers.astype(np.uint32).tobytes() + data)


def _split(part: bytes) -> tuple[np.ndarray, bytes]:
    data = unsqueeze(part)
    n = int.from_bytes(data[:8], "little")
    return np.frombuffer(data, np.uint32, n, 8).astype(np.int64), data[8 + 4 * n:]


def _distinct_pieces(data: np.ndarray, offsets: np.ndarray, ids: pa.Array, buckets: int) -> Iterator[tuple[int, bytes]]:
    pieces = split_pieces(data, offsets)
    bucket = (pieces.hashes % np.uint64(buckets)).astype(np.int64)
    for b in np.unique(bucket):
        which = np.flatnonzero(bucket == b)
        yield int(b), _numbers_and_bytes(pieces.lengths[which], pieces.bytes_of(which))


def _encode_pieces(ranks_file: str):
    def answer(parts: list[bytes]) -> list[bytes]:
        encoding, known, out = _encoding(ranks_file), {}, []
        for part in parts:
            lengths, data = _split(part)
            ends = np.cumsum(lengths)
            codes = []
            for end, length in zip(ends.tolist(), lengths.tolist()):
                piece = data[end - length:end]
                if (ids := known.get(piece)) is None:
                    ids = known[piece] = np.array(encoding.encode_ordinary(piece.decode("utf-8")), np.uint32).tobytes()
                codes.append(ids)
            out.append(_numbers_and_bytes(np.array([len(c) // 4 for c in codes]), b"".join(codes)))
        return out
    return answer


def _place_ids(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, buckets: int, answers: dict[int, bytes]) -> pa.Table:
    pieces = split_pieces(data, offsets)
    bucket = (pieces.hashes % np.uint64(buckets)).astype(np.int64)
    counts = np.zeros(len(bucket), np.int64)
    by_bucket = [(np.flatnonzero(bucket == b), *_split(part)) for b, part in answers.items()]
    for which, sizes, _ in by_bucket:
        counts[which] = sizes
    begins = np.cumsum(counts) - counts
    codes = np.zeros(int(counts.sum()), np.uint32)
    for which, sizes, part in by_bucket:
        codes[gather_runs(begins[which], sizes)] = np.frombuffer(part, np.uint32)
    tokens, at = assemble(pieces.order, counts, codes, pieces.first)
    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer((at * 4).astype(np.int64)), pa.py_buffer(tokens)])
    return pa.table({"id": ids, "ids": packed.cast(pa.binary())})


def encode_texts(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``ids`` of every text: token ids as little-endian unsigned 32-bit integers in one binary.

    No special tokens are added or recognised. A null or empty text has no ids.
    ``docs`` should be read from files, so that a repeated task finds the same rows.
    """
    return ask(pack_texts(docs, id_column, text_column), bucket_count(docs), _distinct_pieces, _encode_pieces(ranks_file),
               _place_ids, "id long, ids binary").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, ranks_file: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of the tokens in ``ids_column``; a null stays null."""
    names = [*encoded.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts, lengths = _token_bytes(ranks_file)
        for batch in batches:
            texts = []
            for packed in batch.column(ids_column):
                tokens = None if packed.as_py() is None else np.frombuffer(packed.as_buffer(), np.uint32).astype(np.int64)
                texts.append(None if tokens is None else data[gather_runs(starts[tokens], lengths[tokens])].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names)
    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def encode_and_decode(docs: DataFrame, folder: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``n_tokens``, ``ids`` and ``decoded`` of every text."""
    ranks_file = os.path.join(folder or tokenizer_folder(), RANKS_FILE)
    coded = decode_ids(encode_texts(docs, ranks_file, id_column, text_column), ranks_file)
    return coded.select(id_column, F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", "decoded")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the bytes they decode to."""
    return encode_and_decode(corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
