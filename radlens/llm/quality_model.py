"""Text quality scores from a factorisation machine.

A text is described by its hashed words and by bins of structure statistics and
of numeric metadata. Besides a weight per feature, the model has a short vector per feature, and two
features interact by the product of their vectors. All pairs are summed in
linear time: half the difference between the square of the sum and the sum of
the squares.

The model is fitted on a bounded sample of labelled texts (``training_rows``,
chosen by a hash of the id), which one task reads, and scores every text whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.llm.tables import corpus_table, unused_name
from radlens.llm.words import NOT_SPACE, slices, split_words

FOLDS, HELD_FOLD = 4, 2
THRESHOLD = 0.7
TRAINING_ROWS = 8000
WORD_FEATURES = 1 << 15
BINS = 24
FACTORS = 8

_ALL = np.arange(256)
_LETTERS = ((_ALL >= 65) & (_ALL <= 90)) | ((_ALL >= 97) & (_ALL <= 122))
_CLASSES = {
    "capitals": (_ALL >= 65) & (_ALL <= 90),
    "digits": (_ALL >= 48) & (_ALL <= 57),
    "symbols": (_ALL > 32) & (_ALL < 127) & ~_LETTERS & ~((_ALL >= 48) & (_ALL <= 57)) & ~np.isin(_ALL, list(b".,")),
    "stops": np.isin(_ALL, list(b".,")),
    "lines": _ALL == 10,
    "beyond ascii": _ALL >= 0xC0,
}
_STATISTICS = len(_CLASSES) + 5
METADATA = ("n_chars",)
MODEL = "weights binary, factors binary, bias double"


def describe(data: np.ndarray, offsets: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, their values and the offset of every text's first one.

    ``metadata`` has a row per text and a column per number; NaN stands for none.
    """
    words, n = split_words(data, offsets, NOT_SPACE), len(offsets) - 1
    counts, text = words.counts(), words.texts()
    size = np.maximum(np.diff(offsets), 1)
    key, times = np.unique(text.astype(np.uint64) << np.uint64(32) | words.hashes >> np.uint64(32), return_counts=True)
    owner = (key >> np.uint64(32)).astype(np.int64)
    distinct = np.bincount(owner, minlength=n)
    top = np.zeros(n)
    np.maximum.at(top, owner, times)
    some = np.maximum(counts, 1)
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / size for kind in _CLASSES.values()]
    bins = [np.sqrt(s) * (BINS - 1) for s in shares]  # finer for small shares
    bins += [np.log2(some), np.log2(size), size / some, distinct / some * (BINS - 1), top / some * (BINS - 1)]
    bins += [np.where(np.isnan(m), 0, 1 + np.log2(1 + np.abs(m))) for m in metadata.T]
    structure = np.stack([np.clip(b, 0, BINS - 1).astype(np.int64) + WORD_FEATURES + i * BINS for i, b in enumerate(bins)], 1)

    weight = 1 + np.log(times)
    norm = np.sqrt(np.bincount(owner, weight**2, n))
    feature = np.concatenate([(key % np.uint64(WORD_FEATURES)).astype(np.int64), structure.ravel()])
    value = np.concatenate([weight / norm[owner], np.full(structure.size, 1 / np.sqrt(len(bins)))])
    owner = np.concatenate([owner, np.repeat(np.arange(n), len(bins))])
    order = np.argsort(owner, kind="stable")
    return feature[order], value[order], np.searchsorted(owner[order], np.arange(n + 1))


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def logits(self, feature: np.ndarray, value: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Score of every row; each has at least one feature."""
        scaled = self.factors[feature] * value[:, None]
        total = np.add.reduceat(scaled, first[:-1])
        pairs = total**2 - np.add.reduceat(scaled**2, first[:-1])
        return self.bias + np.add.reduceat(self.weights[feature] * value, first[:-1]) + pairs.sum(1) / 2


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, features: int, rounds: int = 12, batch: int = 128,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 3) -> FactorizationMachine:
    """Logistic loss, minimised with per-feature step sizes. Without both labels the model is a constant."""
    random = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(features), random.normal(0, 0.02, (features, FACTORS)))
    if len(np.unique(labels)) < 2:
        model.factors[:] = 0
        return model
    seen_weight, seen_factor = np.full(features, 1e-2), np.full((features, FACTORS), 1e-2)
    for _ in range(rounds):
        order = random.permutation(len(rows))
        for some in np.split(order, range(batch, len(order), batch)):
            feature, value = (np.concatenate([rows[i][side] for i in some]) for side in (0, 1))
            sizes = np.array([len(rows[i][0]) for i in some])
            first = np.concatenate([[0], np.cumsum(sizes)])
            error = 1 / (1 + np.exp(-model.logits(feature, value, first))) - labels[some]
            scaled = model.factors[feature] * value[:, None]
            total = np.repeat(np.add.reduceat(scaled, first[:-1]), sizes, 0)
            step = (np.repeat(error, sizes) * value)[:, None] * np.concatenate([np.ones((len(feature), 1)), total - scaled], 1)
            by = np.argsort(feature, kind="stable")
            used, begin = np.unique(feature[by], return_index=True)
            step = np.add.reduceat(step[by], begin) / len(some)
            weight_step = step[:, 0] + decay * model.weights[used]
            factor_step = step[:, 1:] + decay * model.factors[used]
            seen_weight[used] += weight_step**2
            seen_factor[used] += factor_step**2
            model.weights[used] -= rate * weight_step / np.sqrt(seen_weight[used])
            model.factors[used] -= rate * factor_step / np.sqrt(seen_factor[used])
            model.bias -= rate * error.mean()
    return model


def _numbers(batch: pa.RecordBatch, start: int, end: int, names: Sequence[str]) -> np.ndarray:
    columns = [batch.column(n).slice(start, end - start).to_numpy(zero_copy_only=False).astype(float) for n in names]
    return np.stack(columns, 1) if columns else np.zeros((end - start, 0))


def _trainer(metadata: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One model of all rows of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            labels.append(batch.column("label").to_numpy())
            for start, end, data, offsets in slices(batch.column("text")):
                feature, value, first = describe(data, offsets, _numbers(batch, start, end, metadata))
                rows += zip(np.split(feature.astype(np.int32), first[1:-1]), np.split(value.astype(np.float32), first[1:-1]))
        model = fit(rows, np.concatenate([np.zeros(0), *labels]), WORD_FEATURES + (_STATISTICS + len(metadata)) * BINS)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.factors.tobytes()]), pa.array([model.bias])],
                                         ["weights", "factors", "bias"])
    return run


def _scorer(model: FactorizationMachine, text: str, metadata: list[str], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [1 / (1 + np.exp(-model.logits(*describe(d, o, _numbers(batch, start, end, metadata)))))
                      for start, end, d, o in slices(batch.column(text))]
            kept = batch.columns[:len(names) - 1]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.concatenate([np.zeros(0), *scores]))], names)
    return run


def is_held_out(id_column: str) -> Column:
    """Whether a record's label is kept from learning; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_FOLD


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", training_rows: int = TRAINING_ROWS, metadata: Sequence[str] = ()) -> FactorizationMachine:
    """A model of the labels outside the held-out fold; rows without id or label teach nothing.

    ``metadata`` names numeric columns of ``docs`` that describe a text besides its words.
    """
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & ~is_held_out(id_column))
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("double").alias("label"))
              .orderBy(F.xxhash64("id")).limit(training_rows))
    numbers = [f"number{i}" for i in range(len(metadata))]
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                        *[F.col(f"`{m}`").cast("double").alias(n) for m, n in zip(metadata, numbers)])
    # at most training_rows ids are broadcast, and one task learns from as many texts
    rows = texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id")).limit(training_rows).select("label", "text", *numbers)
    found = rows.coalesce(1).mapInArrow(_trainer(numbers), MODEL).first()
    if found is None:  # a table without rows may have no task at all
        return fit([], np.zeros(0), WORD_FEATURES + (_STATISTICS + len(metadata)) * BINS)
    return FactorizationMachine(found.bias, np.frombuffer(found.weights), np.frombuffer(found.factors).reshape(-1, FACTORS), tuple(metadata))


def score_quality(docs: DataFrame, model: FactorizationMachine, text_column: str = "text", columns: list[str] | None = None,
                  score_column: str = "score") -> DataFrame:
    """``columns`` of every row (all by default) and its score, 0 to 1; a null text scores as an empty one.

    ``docs`` needs the metadata columns that the model was trained with; nulls count as missing.
    """
    names = docs.columns if columns is None else columns
    text = unused_name(docs, "_text")
    numbers = [unused_name(docs, f"_number{i}") for i in range(len(model.metadata))]
    kept = [F.col(f"`{c}`") for c in names]
    schema = docs.select(*kept, F.lit(0.0).alias(score_column)).schema
    described = docs.select(*kept, F.coalesce(F.col(text_column), F.lit("")).alias(text),
                            *[F.col(f"`{m}`").cast("double").alias(n) for m, n in zip(model.metadata, numbers)])
    return described.mapInArrow(_scorer(model, text, numbers, schema.names), schema)


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, metadata: Sequence[str] = METADATA) -> DataFrame:
    """Documents that a freshly trained model scores at ``threshold`` or more, with all their columns."""
    score = unused_name(docs, "_score")
    scored = score_quality(docs, train(docs, labels, metadata=metadata), score_column=score)
    return scored.where(F.col(score) >= threshold).drop(score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    docs = corpus_table(spark, folder, "documents")
    model = train(docs, corpus_table(spark, folder, "labels"), metadata=METADATA)
    return score_quality(docs, model, columns=["doc_id"]).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
