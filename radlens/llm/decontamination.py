"""Benchmark passages found in documents with suffix arrays over the documents' words.

Each slice of the corpus is a shard with its own suffix array: the positions of
its words in the order of the words that follow. Every suffix of every
benchmark item is binary-searched in it, which gives the places where at least
``window`` of its words stand verbatim; from there the match is extended to its
full length. Shards hold whole documents, so nothing is shuffled.

The benchmark reaches the tasks in blocks of a bounded number of words. A
larger benchmark makes more blocks, each of which is one more pass over the
rows, with its result written to shared storage, never a larger broadcast. The
driver holds two blocks at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.llm.tables import corpus_table, document_key, settled, unused_name
from radlens.llm.words import ALPHANUMERIC, Words, slices, split_words

WINDOW = 10
BLOCK_WORDS = 1 << 20
_END = np.uint64(0)
MATCHES = "array<struct<item:string,item_word:long,word:long,length:long>>"
FOUND = f"id long, text string, n_words long, n_hit long, matches {MATCHES}"
_MATCH = pa.list_(pa.struct([("item", pa.string()), *[(n, pa.int64()) for n in ("item_word", "word", "length")]]))


class Block:
    """Words of some benchmark items, one after another, each item closed by an end mark."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        column = pa.array(texts, pa.string())
        data = [split_words(d, o, ALPHANUMERIC) for _, _, d, o in slices(column)]
        counts = np.concatenate([np.zeros(0, np.int64), *(w.counts() for w in data)])
        hashes = np.concatenate([np.zeros(0, np.uint64), *(w.hashes for w in data)])
        self.ids = np.array(ids, dtype=object)
        self.words, place = with_ends(hashes, counts)
        self.first = np.cumsum(counts + 1) - counts - 1
        item = np.repeat(np.arange(len(ids)), counts)
        left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
        length = np.minimum(np.repeat(counts, counts), window)
        whole = left >= length
        self.at, self.item, self.length = place[whole], item[whole], length[whole]


def with_ends(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with an end mark after each text, and every word's place among them."""
    place = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)
    out = np.full(len(hashes) + len(counts), _END)
    out[place] = np.maximum(hashes, np.uint64(1))
    return out, place


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` words from each on, by doubling the compared length."""
    def combined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        follow = np.zeros(len(left), np.int64)
        follow[:max(0, len(left) - shift)] = right[shift:] + 1
        return np.unique(left * (len(left) + 1) + follow, return_inverse=True)[1]

    ranks = {1: np.unique(words, return_inverse=True)[1].astype(np.int64)}
    length = 1
    while length * 2 <= depth:
        ranks[length * 2] = combined(ranks[length], ranks[length], length)
        length *= 2
    rank = ranks[length]
    for part in sorted((p for p in ranks if p < length), reverse=True):
        if length + part <= depth:
            rank, length = combined(rank, ranks[part], length), length + part
    return np.argsort(rank, kind="stable")


def search(words: np.ndarray, order: np.ndarray, block: Block, after: bool) -> np.ndarray:
    """Binary search of all item suffixes at once: the first place in ``order`` at which the
    suffix could stand, or with ``after`` the first place behind all its matches."""
    low, high = np.zeros(len(block.at), np.int64), np.full(len(block.at), len(order), np.int64)
    while (open_ := low < high).any():
        query = np.flatnonzero(open_)
        middle = (low[query] + high[query]) >> 1
        below = np.full(len(query), after)
        left = np.arange(len(query))
        for step in range(int(block.length.max())):
            left = left[step < block.length[query[left]]]
            if not len(left):
                break
            place = order[middle[left]] + step
            have = np.where(place < len(words), words[np.minimum(place, len(words) - 1)], _END)
            want = block.words[block.at[query[left]] + step]
            below[left[have != want]] = (have < want)[have != want]
            left = left[have == want]
        low[query[below]] = middle[below] + 1
        high[query[~below]] = middle[~below]
    return low


def occurrences(words: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (item suffix, position) at which the suffix's window stands in ``words``."""
    order = suffix_array(words, int(block.length.max()))
    first, last = search(words, order, block, False), search(words, order, block, True)
    counts = last - first
    suffix = np.repeat(np.arange(len(counts)), counts)
    return suffix, order[np.arange(len(suffix)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]


def match_lengths(words: np.ndarray, block: Block, suffix: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Words that each occurrence matches verbatim, past its window to the first difference."""
    length = block.length[suffix].astype(np.int64)
    left = np.arange(len(suffix))
    while len(left):
        a, b = block.at[suffix[left]] + length[left], position[left] + length[left]
        same = (a < len(block.words)) & (b < len(words))
        same[same] = (block.words[a[same]] == words[b[same]]) & (words[b[same]] != _END)
        left = left[same]
        length[left] += 1
    return length


def maximal_matches(words: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item suffix, position and length of every match that no earlier start would make longer."""
    suffix, position = occurrences(words, block) if len(block.at) and len(words) else (np.zeros(0, np.int64),) * 2
    along = (position - block.at[suffix] + len(block.words)) * (len(words) + 1) + position
    starts = ~np.isin(along - 1, along)
    suffix, position = suffix[starts], position[starts]
    return suffix, position, match_lengths(words, block, suffix, position)


def _covered(matches: list[dict]) -> int:
    """Words inside any match."""
    total = end = 0
    for word, length in sorted((m["word"], m["length"]) for m in matches):
        total += max(0, word + length - max(end, word))
        end = max(end, word + length)
    return total


def _searcher(block: Block, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds one block's matches to what earlier blocks found in the same rows; the last drops the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                found = split_words(data, offsets, ALPHANUMERIC)
                text = pa.array([""] * (end - start)) if last else part.column("text")
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), text, pa.array(found.counts(), pa.int64()), *_merged(found, block, part)],
                    ["id", "text", "n_words", "n_hit", "matches"])
    return run


def _merged(found: Words, block: Block, part: pa.RecordBatch) -> list[pa.Array]:
    counts = found.counts()
    words, _ = with_ends(found.hashes, counts)
    suffix, position, length = maximal_matches(words, block)
    ends = np.cumsum(counts + 1)
    text = np.searchsorted(ends, position, "right")
    item = block.item[suffix]
    matches, n_hit = part.column("matches").to_pylist(), part.column("n_hit").to_pylist()
    for t, i, at, word, n in zip(text.tolist(), item.tolist(), (block.at[suffix] - block.first[item]).tolist(),
                                 (position - (ends - counts - 1)[text]).tolist(), length.tolist()):
        matches[t].append({"item": block.ids[i], "item_word": at, "word": word, "length": n})
    for t in np.unique(text).tolist():
        matches[t].sort(key=lambda m: (m["word"], m["item"], m["item_word"]))
        n_hit[t] = _covered(matches[t])
    return [pa.array(n_hit, pa.int64()), pa.array(matches, _MATCH)]


def benchmark_blocks(benchmark: DataFrame, id_column: str, text_column: str, window: int,
                     block_words: int = BLOCK_WORDS) -> Iterator[Block]:
    """The benchmark's items in blocks, at least one; texts are read one block at a time."""
    ids: list[str] = []
    texts: list[str] = []
    size, some = 0, False
    rows = benchmark.select(F.col(id_column).cast("string"), F.coalesce(F.col(text_column), F.lit("")))
    for item, text in rows.toLocalIterator():
        ids.append("" if item is None else item)
        texts.append(text)
        size += text.count(" ") + 1
        if size >= block_words:
            yield Block(ids, texts, window)
            ids, texts, size, some = [], [], 0, True
    if ids or not some:
        yield Block(ids, texts, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark passages in every document.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z lower-cased. A passage is ``window`` consecutive words of an item,
    or all words of a shorter one. Columns: the id, ``n_words``, ``n_hit``
    (words inside any passage), ``contaminated`` and ``matches``, the longest
    verbatim matches in the order of the document: ``item``, its word and the
    document's ``word`` at which the match starts, from 0, and ``length`` in
    words. A null or wordless text has no passages; neither has a null or
    wordless item. An item without an id counts as one with an empty id.
    """
    frame = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.array().cast(MATCHES).alias("matches"))
    blocks = benchmark_blocks(benchmark, item_column, item_text_column, window, block_words)
    for block, following in itertools.pairwise(itertools.chain(blocks, [None])):
        frame = frame.mapInArrow(_searcher(block, following is None), FOUND)
        if following is not None:
            frame = settled(frame, "passages")
    return frame.select(F.col("id").alias(id_column), "n_words", "n_hit", (F.col("n_hit") > 0).alias("contaminated"), "matches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **columns: str) -> DataFrame:
    """Documents without any benchmark passage, with all their columns; ids may be null or repeated."""
    key = unused_name(docs, "_document")
    keyed = docs.withColumn(key, document_key(id_column, columns.get("text_column", "text")))
    found = find_passages(keyed, benchmark, key, **columns).where("contaminated")
    return keyed.join(found.select(key).distinct(), key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words, items and the longest match."""
    found = find_passages(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
                        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"))
