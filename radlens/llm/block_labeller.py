"""Main text of web pages, chosen block by block with a bidirectional LSTM.

The network reads a page as the sequence of its text blocks, forwards and
backwards, so that every block is judged in the context of the whole page. A
block is given by hashed vectors of the tags and names above it and of its
words, and by its length and share of link text.

There are no labelled pages. The network learns from a bounded sample of pages
that mark their article (``article`` or ``main``). Variants of these pages, with
other names for the article and with further menus, notices, forms, adverts and
comments, teach it to do without these marks. Where no page marks its article,
nothing can be learned, and a block counts as article text unless it stands in a
page part such as a menu or is mostly links.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.llm.page_blocks import TextBlock, read_blocks
from radlens.llm.tables import corpus_table, unused_name

TRAINING_PAGES = 1500
TRAINING_BLOCKS = 100
PATHS, WORDS, HIDDEN = 256, 64, 16
INPUTS = PATHS + WORDS + 3
_MARKS = frozenset({"article", "main"})
#: Names of page parts that are not the article, for the variants to learn from.
ASIDES = ("nav", "header", "footer", "aside", "form", ".menu", ".sidebar", ".ad", ".advert", ".banner", ".cookie", ".notice",
          ".comments", ".comment", ".related", ".share", ".newsletter", ".promo", ".breadcrumb", ".login", ".subscribe", ".widget")
ARTICLES = (("article",), ("main",), ("div", ".content"), ("div", ".article", ".body"), ("div", ".post"), ("section", ".entry"),
            ("div", ".story"), ("main", "article"), ("div", ".main"))


def describe(blocks: list[TextBlock]) -> np.ndarray:
    """One input vector per block."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(out, blocks):
        for name in block.path:
            row[zlib.crc32(name.encode()) % PATHS] = 1
        words = block.text.lower().split(" ")
        places = [PATHS + zlib.crc32(w.encode()) % WORDS for w in words]
        np.add.at(row, places, 1 / np.sqrt(len(words)))
        row[-3:] = np.log1p(len(block.text)) / 8, block.links / len(block.text), 1
    return out


def known_labels(blocks: list[TextBlock]) -> np.ndarray | None:
    """Whether each block is article text, for pages that mark their article; else None."""
    labels = np.array([bool(_MARKS & set(b.path)) and not set(b.path) & set(ASIDES) for b in blocks], float)
    return labels if labels.any() else None


def _variant(blocks: list[TextBlock], labels: np.ndarray, random: np.random.Generator) -> tuple[list[TextBlock], np.ndarray]:
    """The page with another name for its article and further blocks that aren't part of it."""
    mark = ARTICLES[random.integers(len(ARTICLES))]
    pairs = []
    for block, label in zip(blocks, labels):
        path = block.path
        if label:
            path = tuple(n for p in path for n in (mark if p in _MARKS else (p,)))
        pairs.append((TextBlock(path, block.text, block.links), label))
    for _ in range(random.integers(0, 6)):
        aside = ASIDES[random.integers(len(ASIDES))]
        inside = mark if random.random() < 0.3 else ()
        text = blocks[random.integers(len(blocks))].text[:random.integers(5, 400)].strip() or "menu"
        extra = TextBlock(("html", "body", *inside, *(("div", aside) if aside[0] == "." else (aside,)), *(("p",) if random.random() < 0.5 else ())), text, 0)
        run = [(extra, 0.0)] * random.integers(1, 4)
        place = random.integers(len(pairs) + 1)
        pairs[place:place] = run
    return [p[0] for p in pairs], np.array([p[1] for p in pairs])


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.weights = {}
        for side in "fb":
            self.weights["in" + side] = random.normal(0, 0.1, (INPUTS, 4 * HIDDEN))
            self.weights["on" + side] = random.normal(0, 0.1, (HIDDEN, 4 * HIDDEN))
            self.weights["bias" + side] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        self.weights["out"] = random.normal(0, 0.1, (2 * HIDDEN, 1))
        self.weights["shift"] = np.zeros(1)

    def _read(self, inputs: np.ndarray, mask: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        steps = range(len(inputs)) if side == "f" else range(len(inputs) - 1, -1, -1)
        given = inputs @ self.weights["in" + side] + self.weights["bias" + side]
        state = cell = np.zeros((inputs.shape[1], HIDDEN))
        states, trace = np.zeros((*inputs.shape[:2], HIDDEN)), []
        for t in steps:
            gates = given[t] + state @ self.weights["on" + side]
            enter, keep, leave = np.split(1 / (1 + np.exp(-gates[:, :3 * HIDDEN])), 3, 1)
            offer, here = np.tanh(gates[:, 3 * HIDDEN:]), mask[t][:, None]
            new = keep * cell + enter * offer
            trace.append((t, enter, keep, leave, offer, cell, new, state))
            state, cell = here * leave * np.tanh(new) + (1 - here) * state, here * new + (1 - here) * cell
            states[t] = state
        return states, trace

    def scores(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Article probability for padded pages: (blocks, pages, inputs) to (blocks, pages)."""
        states = np.concatenate([self._read(inputs, mask, side)[0] for side in "fb"], 2)
        return 1 / (1 + np.exp(-(states @ self.weights["out"] + self.weights["shift"])[..., 0]))

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss by back-propagation through the sequence."""
        read = {side: self._read(inputs, mask, side) for side in "fb"}
        states = np.concatenate([read["f"][0], read["b"][0]], 2)
        score = 1 / (1 + np.exp(-(states @ self.weights["out"] + self.weights["shift"])[..., 0]))
        error = ((score - labels) * mask / mask.sum())[..., None]
        out = {"out": np.tensordot(states, error, ((0, 1), (0, 1))), "shift": error.sum((0, 1))}
        back = error @ self.weights["out"].T
        for side, part in (("f", back[..., :HIDDEN]), ("b", back[..., HIDDEN:])):
            on = self.weights["on" + side]
            changes, on_change = np.zeros((*inputs.shape[:2], 4 * HIDDEN)), np.zeros_like(on)
            d_state = d_cell = np.zeros((inputs.shape[1], HIDDEN))
            for t, enter, keep, leave, offer, cell, new, before in reversed(read[side][1]):
                here = mask[t][:, None]
                total, shown = d_state + part[t], np.tanh(new)
                d_new = here * (d_cell + total * leave * (1 - shown**2))
                change = np.concatenate([d_new * offer * enter * (1 - enter), d_new * cell * keep * (1 - keep),
                                         here * total * shown * leave * (1 - leave), d_new * enter * (1 - offer**2)], 1)
                changes[t] = change
                on_change += before.T @ change
                d_state, d_cell = change @ on.T + (1 - here) * total, d_new * keep + (1 - here) * d_cell
            out["in" + side] = np.tensordot(inputs, changes, ((0, 1), (0, 1)))
            out["on" + side], out["bias" + side] = on_change, changes.sum((0, 1))
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 8, batch: int = 32, rate: float = 0.01) -> None:
        """Adam over batches of pages of similar length."""
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        pages = sorted(pages, key=lambda p: len(p[1]))
        batches = [pad([x for x, _ in some], [y for _, y in some]) for some in (pages[i:i + batch] for i in range(0, len(pages), batch))]
        random, step = np.random.default_rng(11), 0
        for turn in range(rounds):
            for i in random.permutation(len(batches)):
                step += 1
                for k, g in self.gradients(*batches[i]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g**2 - second[k])
                    self.weights[k] -= rate / (1 + turn) ** 0.5 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)


def pad(inputs: list[np.ndarray], labels: list[np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    """Pages side by side: inputs and mask (and labels) with blocks along the first axis."""
    length = max(map(len, inputs))
    out, mask = np.zeros((length, len(inputs), INPUTS), np.float32), np.zeros((length, len(inputs)))
    marks = np.zeros_like(mask)
    for i, page in enumerate(inputs):
        out[:len(page), i], mask[:len(page), i] = page, 1
        if labels is not None:
            marks[:len(page), i] = labels[i]
    return (out, mask) if labels is None else (out, mask, marks)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two described examples, as marked and as a variant, from every page that marks its article."""
    for whole in batches:
        for start in range(0, whole.num_rows, 100):
            batch, rows = whole.slice(start, 100), []
            for draw, page in zip(batch.column("draw").to_pylist(), batch.column("html").to_pylist()):
                blocks = read_blocks(page)
                labels = known_labels(blocks) if blocks else None
                if labels is None:
                    continue
                random = np.random.default_rng(draw % 2**63)
                if len(blocks) > TRAINING_BLOCKS:
                    begin = random.choice(np.flatnonzero(labels)) - random.integers(TRAINING_BLOCKS)
                    begin = min(max(0, begin), len(blocks) - TRAINING_BLOCKS)
                    blocks, labels = blocks[begin:begin + TRAINING_BLOCKS], labels[begin:begin + TRAINING_BLOCKS]
                for turn, (some, marks) in enumerate(((blocks, labels), _variant(blocks, labels, random))):
                    rows.append((draw, turn, describe(some).tobytes(), marks.tobytes()))
            columns = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                                             ["draw", "turn", "inputs", "labels"])


def train(pages: DataFrame, id_column: str = "page_id", html_column: str = "html",
          training_pages: int = TRAINING_PAGES) -> BlockLabeller | None:
    """A labeller from at most ``training_pages`` pages of any length, chosen by a hash of their id.

    A page of more than ``TRAINING_BLOCKS`` blocks teaches by a run of so many, at random but with article text.
    None when no page marks its article.
    """
    marked = (pages.where(F.lower(F.col(html_column)).rlike(r"<(article|main)[\s>]"))
              .select(F.xxhash64(id_column).alias("draw"), F.col(html_column).alias("html")))
    last = marked.select("draw").orderBy("draw").limit(training_pages).agg(F.max("draw")).first()[0]
    if last is None:
        return None
    # pages are described where they are read, so that their html stays there
    sample = (marked.where(F.col("draw") <= last).mapInArrow(_examples, "draw long, turn int, inputs binary, labels binary")
              .orderBy("draw", "turn").limit(2 * training_pages).select("inputs", "labels").toArrow())
    examples = [(np.frombuffer(x.as_py(), np.float32).reshape(-1, INPUTS), np.frombuffer(y.as_py()))
                for x, y in zip(sample.column(0), sample.column(1))]
    if not examples:
        return None
    model = BlockLabeller()
    model.fit(examples)
    return model


def article_blocks(pages: list[list[TextBlock]], model: BlockLabeller | None, batch: int = 64) -> list[list[TextBlock]]:
    """The blocks of every page that belong to its article, by names and links alone without a model."""
    if model is None:
        return [[b for b in blocks if not set(b.path) & set(ASIDES) and 2 * b.links < len(b.text)] for blocks in pages]
    kept: list[list[TextBlock]] = [[] for _ in pages]
    order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
    while order:
        # pages of one batch have similar lengths; very long ones come alone
        some = order[:max(1, min(batch, 20_000 // len(pages[order[min(batch, len(order)) - 1]])))]
        order = order[len(some):]
        scores = model.scores(*pad([describe(pages[i]) for i in some]))
        for column, i in enumerate(some):
            kept[i] = [b for b, s in zip(pages[i], scores[:, column]) if s >= 0.5]
    return kept


def _extractor(model: BlockLabeller | None, html_column: str, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                found = article_blocks([read_blocks(page) for page in batch.column(html_column).to_pylist()], model)
                texts = pa.array(["\n".join(b.text for b in blocks) for blocks in found], pa.string())
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names[:-1]), texts], names)
    return run


def extract_text(pages: DataFrame, model: BlockLabeller | None, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Every page's other columns and its main text, blocks joined by line ends; empty when there is none.

    A null page counts as empty.
    """
    kept = pages.drop(html_column, text_column)
    schema = kept.withColumn(text_column, F.lit("")).schema
    source_name = unused_name(pages, "_html")
    source = pages.select(*[F.col(f"`{c}`") for c in kept.columns], F.coalesce(F.col(html_column), F.lit("")).alias(source_name))
    return source.mapInArrow(_extractor(model, source_name, schema.names), schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = corpus_table(spark, folder, "pages")
    return extract_text(pages, train(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
