"""A bigram language model with deleted interpolation, learned from and applied to a corpus.

A token's probability mixes its relative frequency after the word before it,
its relative frequency anywhere and a uniform share:

    p(w | v) = a * c(v w) / c(v) + b * c(w) / N + c / (V + 1)

The weights a, b and c belong to the bucket of c(v): often seen contexts are
trusted more. Expectation-maximisation learns them on held-out counts: each
training token is left out of the counts in turn and then predicted.

Blocks of texts ask for the counts of their distinct words and word pairs once;
the counts found are written down with the texts' token order, so learning and
scoring are passes over files without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.llm.blocks import ask, bucket_count, pack_numbers, pack_texts, unpack_numbers
from radlens.llm.tables import corpus_table, settled
from radlens.llm.words import NOT_SPACE, mix, split_words

FOLDS, HELD_FOLD = 7, 2
#: Hash bits of a word or word pair; 2^48 keys keep collisions rare up to some 10^12 distinct pairs.
KEY_BITS = 48
_END = np.uint64(1)
_STEPS = 4  # bins per doubling of a probability
EVIDENCE = "ids array<long>, lengths array<long>, tokens long, distinct long, counts binary"


def held_out(ids: list[int | None]) -> np.ndarray:
    """Whether each record is kept from learning; a null id counts as an empty one."""
    return np.array([zlib.crc32(b"" if i is None else str(i).encode()) % FOLDS == HELD_FOLD for i in ids], bool)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens (each text's words and one end), of each with the token before it, and tokens per text."""
    words = split_words(data, offsets, NOT_SPACE)
    counts = words.counts()
    single = np.full(len(words.hashes) + len(counts), _END)
    single[np.arange(len(words.hashes)) + words.texts()] = words.hashes
    before = np.concatenate([[_END], single[:-1]])
    shift = np.uint64(64 - KEY_BITS)
    return single >> shift, mix(before * np.uint64(0x9E3779B97F4A7C15) + single) >> shift, counts + 1


def _ask_counts(data: np.ndarray, offsets: np.ndarray, ids: pa.Array, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Distinct keys and their occurrences in training texts; every bucket is asked, for it knows part of the totals."""
    single, pair, lengths = _tokens(data, offsets)
    learns = np.repeat(~held_out(ids.to_pylist()), lengths).astype(float)
    found = []
    for keys in (single, pair):
        distinct, order = np.unique(keys, return_inverse=True)
        found.append((distinct, np.bincount(order, learns, len(distinct)).astype(np.uint64), distinct % np.uint64(buckets)))
    for bucket in range(buckets):
        parts = []
        for distinct, counts, owner in found:
            mine = owner == bucket
            parts += [np.diff(distinct[mine], prepend=np.uint64(0)), counts[mine]]
        yield bucket, pack_numbers(*parts)


def _count(parts: list[bytes]) -> list[bytes]:
    """Occurrences of every key in the whole corpus, and the bucket's number of tokens and of distinct ones."""
    asked = [unpack_numbers(p) for p in parts]
    totals = []
    for side in (0, 2):
        keys = [np.cumsum(a[side]) for a in asked]
        order = np.unique(np.concatenate(keys), return_inverse=True)[1]
        sums = np.bincount(order, np.concatenate([a[side + 1] for a in asked]).astype(float)).astype(np.uint64)
        totals.append((sums, np.split(sums[order], np.cumsum([len(k) for k in keys])[:-1])))
    (sums, singles), (_, pairs) = totals
    whole = np.array([sums.sum(), (sums > 0).sum()], np.uint64)
    return [pack_numbers(whole, s, p) for s, p in zip(singles, pairs)]


def _write_down(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, buckets: int, answers: dict[int, bytes]) -> pa.Table:
    single, pair, lengths = _tokens(data, offsets)
    got = {b: unpack_numbers(p) for b, p in answers.items()}
    whole = sum(g[0] for g in got.values())
    columns = []
    for side, keys in ((1, single), (2, pair)):
        distinct, order = np.unique(keys, return_inverse=True)
        owner, counts = distinct % np.uint64(buckets), np.zeros(len(distinct), np.uint64)
        for bucket, numbers in got.items():
            counts[owner == bucket] = numbers[side]
        columns.append(counts[order])
    return pa.table({"ids": pa.array([ids.to_pylist()], pa.list_(pa.int64())), "lengths": pa.array([lengths], pa.list_(pa.int64())),
                     "tokens": pa.array([int(whole[0])], pa.int64()), "distinct": pa.array([int(whole[1])], pa.int64()),
                     "counts": pa.array([pack_numbers(*columns)], pa.binary())})


class _Texts:
    """Counts of the tokens of some texts: their own, that of the token before, and of both together."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.ids = batch.column("ids")[row].values
        self.lengths = batch.column("lengths")[row].values.to_numpy()
        self.total, self.distinct = batch.column("tokens")[row].as_py(), batch.column("distinct")[row].as_py()
        self.single, self.pair = (x.astype(float) for x in unpack_numbers(batch.column("counts")[row].as_py()))
        first = np.cumsum(self.lengths) - self.lengths
        self.context = np.concatenate([[0.0], self.single[:-1]])
        self.context[first] = self.single[first + self.lengths - 1]  # a text starts after an end
        self.held = held_out(self.ids.to_pylist())


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, then one bucket per doubling of the count."""
    return np.where(counts > 0, np.log2(np.maximum(counts, 1)).astype(np.int64) + 1, 0)


def _bins(share: np.ndarray) -> np.ndarray:
    return np.where(share > 0, np.round(-_STEPS * np.log2(np.maximum(share, 1e-300))), -1).astype(np.int64)


def _left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each combination of bucket, pair share and single share predicts a left-out training token."""
    for batch in batches:
        for row in range(batch.num_rows):
            t = _Texts(batch, row)
            learns = np.repeat(~t.held, t.lengths)
            context, pair, single = t.context[learns] - 1, t.pair[learns] - 1, t.single[learns] - 1
            keys = np.stack([context_bucket(context), _bins(pair / np.maximum(context, 1)), _bins(single / max(1, t.total - 1))])
            cells, n = np.unique(keys, axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(k) for k in cells), pa.array(n)], ["bucket", "pair", "single", "n"])


def learn_weights(bucket: np.ndarray, pair: np.ndarray, single: np.ndarray, n: np.ndarray, distinct: int,
                  rounds: int = 200) -> np.ndarray:
    """Mixture weights of every bucket by expectation-maximisation; buckets without data share evenly."""
    shares = np.stack([np.where(x >= 0, 2.0 ** (-x / _STEPS), 0.0) for x in (pair, single)] + [np.full(len(n), 1 / (distinct + 1))])
    weights = np.full((65, 3), 1 / 3)
    for _ in range(rounds):
        parts = weights[bucket].T * shares
        parts *= n / parts.sum(0)
        sums = np.stack([np.bincount(bucket, p, 65) for p in parts], 1)
        seen = sums.sum(1) > 0
        new = weights.copy()
        new[seen] = sums[seen] / sums[seen].sum(1, keepdims=True)
        done = np.abs(new - weights).max() < 1e-6
        weights = new
        if done:
            break
    # unseen words must keep some probability in every bucket
    return np.maximum(weights, 1e-6) / np.maximum(weights, 1e-6).sum(1, keepdims=True)


def _scorer(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                t = _Texts(batch, row)
                first = np.cumsum(t.lengths) - t.lengths
                mixed = (weights[context_bucket(t.context)] * np.stack(
                    [t.pair / np.maximum(t.context, 1), t.single / max(1, t.total), np.full(len(t.single), 1 / (t.distinct + 1))], 1)).sum(1)
                base = np.log10((t.single + 1) / (t.total + t.distinct + 1))
                yield pa.RecordBatch.from_arrays(
                    [t.ids, pa.array(t.held), pa.array(t.lengths), pa.array(np.add.reduceat((t.single > 0).astype(np.int64), first)),
                     pa.array(np.full(len(first), t.total)), pa.array(np.add.reduceat(base, first)),
                     pa.array(np.add.reduceat(np.log10(mixed), first))],
                    ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from the texts that are not held out.

    Tokens are runs without ASCII white space, with A-Z lower-cased, and one end
    per text, so a null or empty text has one token. Columns: the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with add-one smoothing) and
    ``score``. ``docs`` should be read from files, so that a repeated task finds
    the same rows.
    """
    evidence = settled(ask(pack_texts(docs, id_column, text_column), bucket_count(docs), _ask_counts, _count, _write_down, EVIDENCE), "counts")
    # at most 65 buckets by the bins of two shares, whatever the corpus size
    cells = (evidence.mapInArrow(_left_out, "bucket long, pair long, single long, n long")
             .groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n")).toPandas())
    distinct = evidence.agg(F.max("distinct")).first()[0] or 0
    weights = learn_weights(*(cells[c].to_numpy() for c in ("bucket", "pair", "single", "n")), distinct)
    return evidence.mapInArrow(_scorer(weights), "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                               "base_score double, score double").withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of the corpus."""
    return score_texts(corpus_table(spark, folder, "documents"))
