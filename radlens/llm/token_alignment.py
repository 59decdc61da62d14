"""Alignment of two tokenizers over a corpus by interval coalescing.

Both tokenizers cover the same bytes of a text. All their tokens are sorted by
where they start, and a group ends where a token starts at or behind the
furthest end so far, so groups are the shortest stretches that hold whole tokens
on both sides. Every token of one side is linked with every token of the other
side in its group.

How many documents of the corpus link two token ids tells good counterparts
from chance. A block of texts asks for each of its distinct id pairs once;
Spark adds the blocks' counts up and joins them back.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.llm.blocks import pack_numbers, unpack_numbers
from radlens.llm.tables import corpus_table, settled
from radlens.llm.token_store import encode_slice
from radlens.llm.words import gather_runs, slices

LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK_BYTES, PART_BYTES = 3 << 20, 1 << 19  # a block is aligned part by part, which bounds a task's memory
ID_BITS = 20  # of a token id, so that two ids and a text's number fit in 64 bits
LARGE_GROUP = 256
FACTS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCKS = f"block long, ids array<long>, {', '.join(f'{f} array<long>' for f in FACTS)}, groups_sha256 array<string>, pairs binary"
FOUND = f"id long, {', '.join(f'{f} long' for f in FACTS)}, n_best long, count_sum long, groups_sha256 string"


@dataclass
class Table:
    """Byte strings by number, one after another."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> Table:
        if len(strings) > 1 << ID_BITS:
            raise ValueError(f"vocabularies of more than {1 << ID_BITS} tokens are not supported")
        lengths = np.array([len(s) for s in strings])
        return cls(np.frombuffer(b"".join(strings), np.uint8), np.cumsum(lengths) - lengths, lengths)

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        return self.data[gather_runs(self.starts[numbers], self.lengths[numbers])]


@functools.cache
def _level_tokens(path: str) -> Table:
    """Bytes of every token of a byte-level vocabulary, which spells each byte as one visible character."""
    from tokenizers import Tokenizer
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = Tokenizer.from_file(path).get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(byte_of[c] for c in token)
    return Table.of(tokens)


@functools.cache
def _piece_model(path: str):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    return model, Table.of([bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces])


@functools.cache
def _numerals(count: int) -> Table:
    """Decimal numerals below ``count``."""
    return Table.of([b"%d" % i for i in range(count)])


def coalesce(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token on either side; both sides cover the same bytes."""
    lengths = np.concatenate([a_lengths, b_lengths])
    starts = np.concatenate([np.cumsum(a_lengths) - a_lengths, np.cumsum(b_lengths) - b_lengths])
    side = np.arange(len(lengths)) >= len(a_lengths)
    order = np.lexsort((side, starts))
    furthest = np.maximum.accumulate((starts + lengths)[order])
    group = np.empty(len(lengths), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= furthest[:-1])])[:len(order)]
    return group[:len(a_lengths)], group[len(a_lengths):]


def linked_pairs(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                 text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, id of A, id of B) of all links as one number each, and how many links each has.

    ``text`` is the text number of every token of A. Large groups are reduced to
    distinct ids first, so a long stretch of repeated tokens makes few pairs.
    """
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    a_count, b_count = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    b_first, a_first = np.cumsum(b_count) - b_count, np.cumsum(a_count) - a_count
    large = a_count * b_count > LARGE_GROUP
    small = np.flatnonzero(~large[a_group])
    partners = b_count[a_group[small]]
    own = text[small].astype(np.uint64) << np.uint64(2 * ID_BITS) | a[small].astype(np.uint64) << np.uint64(ID_BITS)
    keys = [np.repeat(own, partners) | b[gather_runs(b_first[a_group[small]], partners)].astype(np.uint64)]
    keys, counts = ([x] for x in np.unique(keys[0], return_counts=True))
    for group in np.flatnonzero(large):
        at = a_first[group]
        left, left_count = np.unique(a[at:at + a_count[group]], return_counts=True)
        right, right_count = np.unique(b[b_first[group]:b_first[group] + b_count[group]], return_counts=True)
        own = np.uint64(text[at]) << np.uint64(2 * ID_BITS) | left.astype(np.uint64) << np.uint64(ID_BITS)
        keys.append((own[:, None] | right.astype(np.uint64)).ravel())
        counts.append(np.outer(left_count, right_count).ravel())
    if len(keys) == 1:
        return keys[0], counts[0]
    distinct, order = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(order, np.concatenate(counts)).astype(np.int64)


def written_groups(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                   a_first: np.ndarray) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``a_first`` has every text's first token of A, and their number."""
    ids, side = np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)])
    # within a group the tokens of A come first
    place = np.concatenate([np.arange(len(a)) + np.searchsorted(b_group, a_group),
                            np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")])
    order = np.empty(len(ids), np.int64)
    order[place] = np.arange(len(ids))
    group = np.concatenate([a_group, b_group])[order]
    side = side[order]
    last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)[:len(ids)]
    numerals = _numerals(1 << int(ids.max(initial=0)).bit_length())
    lengths = numerals.lengths[ids[order]] + 1
    ends = np.cumsum(lengths)
    out = np.empty(int(lengths.sum()), np.uint8)
    marks = np.where(last, np.where(side == 0, ord("|"), ord(";")), ord(","))
    is_mark = np.zeros(len(out), bool)
    is_mark[ends - 1] = True
    out[is_mark], out[~is_mark] = marks, numerals.joined(ids[order])
    # a text starts where its first token of A stands, one mark after the text before
    starts = np.concatenate([[0], ends])[np.append(place[:len(a)], len(ids))[a_first]]
    data = out.tobytes()
    return [data[s:max(s, e - 1)] for s, e in zip(starts[:-1].tolist(), starts[1:].tolist())]


def _spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each."""
    return np.insert(data, offsets[:-1], 0x20), offsets + np.arange(len(offsets))


def _covering(ids: np.ndarray, counts: np.ndarray, table: Table, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text's tokens join to its bytes."""
    joined = table.joined(ids)
    sizes = np.concatenate([[0], np.cumsum(table.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
    return np.array([np.array_equal(joined[s:e], data[t:u]) for s, e, t, u in
                     zip(sizes[:-1], sizes[1:], offsets[:-1], offsets[1:])], bool)


def align_slice(texts: list[str], data: np.ndarray, offsets: np.ndarray, level_file: str, piece_file: str) -> dict[str, np.ndarray | list[str]]:
    """Counts and digests of every text, and the distinct linked pairs of them all."""
    data, offsets = _spaced(data, offsets)
    ended, a_counts = encode_slice(data, offsets, level_file)
    keep = np.ones(len(ended), bool)
    keep[np.cumsum(a_counts) - 1] = False  # the end that closes every text
    a, a_counts = ended[keep].astype(np.int64), a_counts - 1
    model, pieces = _piece_model(piece_file)
    coded = model.encode(texts, num_threads=1)
    b_counts = np.fromiter(map(len, coded), np.int64, len(coded))
    b = np.concatenate([np.zeros(0, np.int64), *(np.array(c, np.int64) for c in coded)])
    level = _level_tokens(level_file)
    good = ((np.diff(offsets) > 1) & _covering(a, a_counts, level, data, offsets) & _covering(b, b_counts, pieces, data, offsets))
    a, b = a[np.repeat(good, a_counts)], b[np.repeat(good, b_counts)]
    a_counts, b_counts = a_counts * good, b_counts * good

    a_group, b_group = coalesce(level.lengths[a], pieces.lengths[b])
    a_first = np.concatenate([[0], np.cumsum(a_counts)])
    text = np.repeat(np.arange(len(texts)), a_counts)
    opens = np.append(True, a_group[1:] != a_group[:-1])[:len(a)]
    links = np.bincount(text, np.bincount(b_group)[a_group] if len(a) else None, len(texts)).astype(np.int64)
    pairs, counts = linked_pairs(a, b, a_group, b_group, text)
    written = written_groups(a, b, a_group, b_group, a_first)
    return {"n_a": a_counts, "n_b": b_counts, "n_groups": np.bincount(text[opens], minlength=len(texts)), "n_links": links,
            "groups_sha256": [hashlib.sha256(w).hexdigest() if w else "" for w in written], "pairs": pairs, "links": counts}


def _align_block(column: pa.Array, level_file: str, piece_file: str) -> dict[str, np.ndarray]:
    """:func:`align_slice` of all texts, taken in parts."""
    parts = []
    for start, end, data, offsets in slices(column, PART_BYTES):
        part = align_slice(column.slice(start, end - start).to_pylist(), data, offsets, level_file, piece_file)
        part["pairs"] += np.uint64(start) << np.uint64(2 * ID_BITS)
        parts.append(part)
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def _aligner(level_file: str, piece_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end, _, _ in slices(batch.column("text"), BLOCK_BYTES):
                found = _align_block(batch.column("text").slice(start, end - start), level_file, piece_file)
                packed = pack_numbers(np.diff(found["pairs"], prepend=np.uint64(0)), found["links"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([batch.column("id").slice(start, end - start).to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([found[f]], pa.list_(pa.int64())) for f in FACTS), pa.array([found["groups_sha256"]], pa.list_(pa.string())),
                     pa.array([packed], pa.binary())], ["block", "ids", *FACTS, "groups_sha256", "pairs"])
                number += 1
    return run


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, id pair and number of links of everything that a block holds linked."""
    steps, links = unpack_numbers(packed)
    keys = np.cumsum(steps)
    return (keys >> np.uint64(2 * ID_BITS)).astype(np.int64), (keys & np.uint64((1 << 2 * ID_BITS) - 1)).astype(np.int64), links.astype(np.int64)


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            pair, docs = np.unique(_unpacked(batch.column("pairs")[row].as_py())[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), batch.column("block")[row].as_py())), pa.array(pair), pa.array(docs)],
                                             ["block", "pair", "docs"])


def _summed(block: pa.Table, known: pa.Table) -> pa.Table:
    """A block's texts with the sums over their links."""
    text, pair, links = _unpacked(block.column("pairs")[0].as_py())
    order = np.argsort(known.column("pair").to_numpy())
    at = order[np.searchsorted(known.column("pair").to_numpy(), pair, sorter=order)] if len(pair) else np.zeros(0, np.int64)
    docs, most = known.column("docs").to_numpy()[at], known.column("most").to_numpy()[at]
    ids = block.column("ids")[0].values

    def total(values: np.ndarray) -> pa.Array:
        sums = np.zeros(len(ids), np.int64)
        np.add.at(sums, text, values)
        return pa.array(sums)
    return pa.table({"id": ids, **{f: block.column(f)[0].values for f in FACTS}, "n_best": total(links * (docs == most)),
                     "count_sum": total(links * docs), "groups_sha256": block.column("groups_sha256")[0].values})


def pair_counts(asked: DataFrame) -> DataFrame:
    """Documents that link each id pair, and the most that any pair with the same id of A has."""
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.shiftright("pair", ID_BITS))
    return counts.join(counts.groupBy("a").agg(F.max("docs").alias("most")), "a").select("pair", "docs", "most")


def align_tokens(docs: DataFrame, level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a piece model (B) meet in every text.

    A encodes a space and the text, B the text, before which it adds a space
    itself; names of special tokens in a text are ordinary text. Columns: the id,
    ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that
    share a group), ``n_best`` (links whose pair of ids no pair with the same id
    of A exceeds in documents), ``count_sum`` (documents of the linked pairs,
    summed over links) and ``groups_sha256``. A null or empty text, and one whose
    tokens don't join to its bytes, has no tokens: zeros and an empty digest.
    Repeated rows are documents of their own.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    blocks = settled(texts.mapInArrow(_aligner(level_file, piece_file), BLOCKS), "aligned")
    asked = settled(blocks.select("block", "pairs").mapInArrow(_asked, "block long, pair long, docs long"), "linked-ids")
    known = asked.select("block", "pair").join(pair_counts(asked), "pair")
    return (blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_summed, FOUND)
            .withColumnRenamed("id", id_column))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Both tokenizers' alignment over every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (LEVEL_FILE, PIECE_FILE))
    return align_tokens(corpus_table(spark, folder, "documents"), *files)
