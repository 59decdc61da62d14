"""Jaccard join of documents on word shingles, with a token-group matrix.

1. Every document's shingle set is reduced to a digest and to band keys of
   min-hashes. Equal sets become one; the others are partitioned into families
   of possibly similar sets, the connected components of shared band keys.
2. A family is dealt into blocks of a bounded number of sets, each of which is one
   task. There, similar sets form groups of 32. A group's row of the token-group
   matrix holds, for every token of any member, which members have it. A query
   set's tokens found in that union bound its overlap with each member, so only
   groups whose bound reaches the threshold, and which are not yet wholly
   connected to the query, are opened for exact counts.
3. A family of several blocks is dealt twice, at random, which connects the bulk
   of a large group of near copies. If its sets outside the largest component fit
   one block, they are then compared with the whole family. Otherwise the family is
   a chain of loosely similar sets, and each is compared only with the sets that
   share a band key with it.
4. Components are built from the links found, at most one per set and task.

Two sets linked at the threshold share a band key with a probability above
1 - 1e-9; everything after the band keys is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.llm.tables import corpus_table, document_key, settled, unused_name
from radlens.llm.words import NOT_SPACE, distinct_per_text, mix, shingles, slices, split_words
from radlens.operators.graph import linked_components, shared_components

SHINGLE_WORDS = 4
PERCENT = 85
MISSED = 1e-9
BAND_HASHES, MOST_HASHES = 6, 450
BLOCK_SETS = 2048
GROUP_SETS = 32
DEALS = 2


def band_shape(percent: int) -> tuple[int, int]:
    """Bands and hashes per band with which sets linked at ``percent`` share no band key with a probability below ``MISSED``.

    Lower thresholds have fewer hashes per band, which keeps the number of all hashes near ``MOST_HASHES``.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100: {percent}")
    for hashes in range(BAND_HASHES, 0, -1):
        same = (percent / 100) ** hashes
        bands = 1 if same == 1 else math.ceil(math.log(MISSED) / math.log1p(-same))
        if bands * hashes <= MOST_HASHES:
            break
    return bands, hashes


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts: its rows, the sorted distinct shingles of each text and their offsets."""
    for start, end, data, offsets in slices(column):
        words = split_words(data, offsets, NOT_SPACE)
        hashes, at = shingles(words, size)
        yield start, end, *distinct_per_text(hashes, words.texts()[at], end - start)


def _digests(tokens: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """128 bits of every set, whatever the order of its tokens; None for an empty one."""
    sums = np.zeros((len(first), 2), np.uint64)
    for side, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ np.uint64(salt)))])
        sums[:-1, side] = total[first[1:]] - total[first[:-1]]
    return [s.tobytes() if n else None for s, n in zip(sums, np.diff(first))]


def _band_keys(tokens: np.ndarray, first: np.ndarray, bands: int, hashes: int) -> np.ndarray:
    """One key per band for every set that isn't empty."""
    starts = first[:-1][np.diff(first) > 0]
    keys = np.zeros((len(starts), bands), np.uint64)
    if len(starts):
        short = (tokens >> np.uint64(32)).astype(np.uint32)
        factors = np.random.default_rng(7).integers(0, 2**31, bands * hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        for i, factor in enumerate(factors):
            least = np.minimum.reduceat(short * factor, starts)
            keys[:, i // hashes] = mix(keys[:, i // hashes] + least + np.uint64(i))
    return keys


def _profiler(size: int, percent: int):
    bands, hashes = band_shape(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, tokens, first in _sets(batch.column("text"), size):
                part = batch.slice(start, end - start)
                counts = np.diff(first)
                keys = _band_keys(tokens, first, bands, hashes).view(np.int64)
                offsets = np.concatenate([[0], np.cumsum((counts > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), pa.array(counts, pa.int64()),
                     pa.array(_digests(tokens, first), pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                    ["id", "text_key", "n_shingles", "digest", "keys"])
    return run


def _key_reader(percent: int):
    """Band keys of sets that are at hand as tokens."""
    bands, hashes = band_shape(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_SETS):
                part = batch.slice(start, GROUP_SETS)
                sets = [np.frombuffer(t, np.uint64) for t in part.column("tokens").to_pylist()]
                first = np.cumsum([0, *map(len, sets)])
                keys = _band_keys(np.concatenate(sets), first, bands, hashes).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest"), pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands),
                                                                     pa.array(keys.ravel()))], ["digest", "keys"])
    return run


def _set_reader(size: int):
    """Texts to shingle sets, for the few documents that have similar ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, tokens, first in _sets(batch.column("text"), size):
                part = batch.slice(start, end - start)
                sets = [tokens[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest"), part.column("family"), part.column("blocks"), pa.array(sets, pa.binary())],
                    ["digest", "family", "blocks", "tokens"])
    return run


def link_sets(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """Smallest index of the set that each set is connected to by links, itself included.

    Sets with the same value in ``known`` are connected from the start.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort([s[0] for s in sets], kind="stable")  # the least hash is a min-hash: similar sets come together
    tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    ends = np.cumsum(sizes[order])
    starts = ends - sizes[order]
    label = np.arange(len(sets)) if known is None else np.unique(known[order], return_inverse=True)[1]
    members_of = np.zeros(int(tokens.max()) + 1, np.uint32)
    for begin in range(0, len(sets), GROUP_SETS):
        group = np.arange(begin, min(begin + GROUP_SETS, len(sets)))
        for bit, member in enumerate(group):
            members_of[tokens[starts[member]:ends[member]]] |= np.uint32(1 << bit)
        # later sets query this group, and so do its own members
        masks = members_of[tokens[starts[begin]:]]
        bound = np.add.reduceat((masks != 0).astype(np.int64), starts[begin:] - starts[begin])
        opened = np.flatnonzero(bound * 100 >= percent * sizes[order[begin:]]) + begin
        for query in opened:
            if (label[group] == label[query]).all():
                continue
            own = masks[starts[query] - starts[begin]:ends[query] - starts[begin]]
            shared = ((own[:, None] >> np.arange(len(group), dtype=np.uint32)) & np.uint32(1)).sum(0).astype(np.int64)
            union = sizes[order[query]] + sizes[order[group]] - shared
            for other in np.unique(label[group[shared * 100 >= percent * union]]):
                mine = label[query]
                label[label == max(mine, other)] = min(mine, other)
        members_of[tokens[starts[begin]:ends[group[-1]]]] = 0
    least = np.full(len(sets), len(sets))
    np.minimum.at(least, label, order)
    out = np.empty(len(sets), np.int64)
    out[order] = least[label]
    return out


def _linker(percent: int):
    def run(table: pa.Table) -> pa.Table:
        component = table.column("component").to_numpy()
        label = link_sets([np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()], percent, component)
        joined = sorted({(own, other) for own, other in zip(component, component[label]) if own != other})
        return pa.table({"node": pa.array([own for own, _ in joined], pa.binary()),
                         "other": pa.array([other for _, other in joined], pa.binary())})
    return run


def _links(tasks: DataFrame, percent: int) -> DataFrame:
    """Components of sets that links within a task unite, as pairs of their names."""
    return settled(tasks.select("family", "task", "component", "tokens").groupBy("family", "task")
                   .applyInArrow(_linker(percent), "node binary, other binary"), "links")


def _tasks_outside_largest(placed: DataFrame, block_sets: int) -> DataFrame:
    """Tasks that compare the sets outside their family's largest component with the whole family."""
    sizes = placed.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("family").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"))
               .where(F.col("n") > F.col("top.n"))
               .select("family", F.col("top.component").alias("largest"), F.ceil(F.col("top.n") / block_sets).alias("first"),
                       F.ceil((F.col("n") - F.col("top.n")) / block_sets).alias("others")))
    bulk, spread = F.col("component") == F.col("largest"), F.xxhash64("digest")
    own = F.when(bulk, F.pmod(spread, "first")).otherwise(F.col("first") + F.pmod(spread, "others"))
    end = F.col("first") + F.col("others")
    return (placed.join(largest, "family").withColumn("own", own)
            .withColumn("with", F.explode(F.sequence(F.when(bulk, F.col("first")).otherwise(F.lit(0)), end - 1)))
            .where("own != with")
            .select("digest", "component", "family", (F.least("own", "with") * end + F.greatest("own", "with")).alias("task")))


def _remaining_tasks(sets: DataFrame, linked: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Tasks for the links that random blocks of large families may have missed."""
    placed = settled(sets.select("digest", "family").join(linked, F.col("digest") == F.col("node"), "left")
                     .select("digest", "family", F.coalesce("component", "digest").alias("component")), "placed")
    sizes = placed.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    loose = sizes.groupBy("family").agg((F.sum("n") - F.max("n")).alias("apart")).where(F.col("apart") > block_sets).select("family")
    loose = settled(loose, "loose-families")
    tasks = _tasks_outside_largest(placed.join(loose, "family", "left_anti"), block_sets)
    if not loose.isEmpty():
        keys = sets.join(loose, "family", "left_semi").select("digest", "tokens").mapInArrow(
            _key_reader(percent), "digest binary, keys array<long>")
        buckets = (keys.select("digest", F.explode(F.array_distinct("keys")).alias("family"))
                   .join(placed.select("digest", "component"), "digest").select("digest", "family", "component"))
        tasks = tasks.union(_tasks_outside_largest(settled(buckets, "buckets"), block_sets))
    return sets.select("digest", "tokens").join(tasks, "digest")


def link_families(sets: DataFrame, percent: int = PERCENT, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``node`` and ``component`` of every set with a link.

    ``sets`` has ``digest``, ``tokens`` (sorted 64-bit hashes), ``family`` (a number) and
    ``blocks``, the number of blocks of ``block_sets`` that the family fills.
    """
    def dealt(turn):
        return turn * F.col("blocks") + F.pmod(F.xxhash64("digest", turn), "blocks")
    turns = F.sequence(F.lit(1), F.least("blocks", F.lit(DEALS)))
    links = _links(sets.select("family", F.col("digest").alias("component"), "tokens", F.explode(F.transform(turns, dealt)).alias("task")), percent)
    linked = linked_components(links)
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return linked
    return linked_components(links.union(_links(_remaining_tasks(large, linked, percent, block_sets), percent)))


def similarity_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: its id, ``n_shingles`` and ``component_id``.

    Words are runs without ASCII white space, with A-Z lower-cased; a document's
    set holds its distinct shingles of ``size`` words, or all its words as one
    when it has fewer. Documents are linked when their sets' intersection is at
    least ``percent`` of their union; ``component_id`` is the smallest id
    reachable by links. Documents without words or text are linked with nothing.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    profiles = settled(keyed.mapInArrow(
        _profiler(size, percent), "id long, text_key long, n_shingles long, digest binary, keys array<long>"), "profiles")

    held = profiles.where("n_shingles > 0")
    # equal sets have equal keys, so one row per set is shuffled and not one per key
    keys = held.groupBy("digest").agg(F.any_value("keys").alias("keys")).select("digest", F.explode(F.array_distinct("keys")).alias("key"))
    # families only gather candidates, so 64 bits of a digest are enough to name a set here
    families = settled(shared_components(keys.select(F.xxhash64("digest").alias("node"), "key")), "families")
    blocks = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    one_each = held.groupBy("digest").agg(F.min(F.struct("id", "text_key")).alias("first"))
    candidates = (families.join(blocks, "component").join(one_each, F.col("node") == F.xxhash64("digest"))
                  .select("digest", F.col("component").alias("family"), "blocks", "first.id", "first.text_key"))

    same = keyed["id"].eqNullSafe(candidates["id"]) & (keyed["text_key"] == candidates["text_key"])
    sets = settled(keyed.join(candidates, same).select("digest", "family", "blocks", "text")
                   .mapInArrow(_set_reader(size), "digest binary, family long, blocks int, tokens binary")
                   .dropDuplicates(["digest"]), "sets")
    linked = link_families(sets, percent)
    named = (held.groupBy("digest").agg(F.min("id").alias("least"))
             .join(linked, F.col("digest") == F.col("node"), "left")
             .select("digest", "least", F.coalesce("component", "digest").alias("component")))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return (profiles.select("id", "n_shingles", "digest")
            .join(named.join(ids, "component").select("digest", "component_id"), "digest", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def drop_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 size: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of every component, with all columns.

    Null ids come last, and the texts' hashes decide between equal ids. Rows equal
    in id and text stay or go together.
    """
    key = unused_name(docs, "_document")
    keyed = docs.withColumn(key, document_key(id_column, text_column))
    components = similarity_components(keyed, key, text_column, size, percent).withColumnRenamed(key, "node")
    others = settled(components.where("node != component_id").select("node", "component_id"), "near-copies")
    members = others.union(others.select("component_id", "component_id")).distinct()
    ranked = (keyed.select(F.col(key).alias("node"), F.struct(F.col(id_column).isNull(), F.col(id_column), F.col(key).alias("node")).alias("rank"))
              .join(members, "node"))
    first = ranked.groupBy("component_id").agg(F.min("rank").getField("node").alias("first"))
    dropped = members.join(first, "component_id").where("node != first").select(F.col("node").alias(key))
    return keyed.join(dropped, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy component of every document."""
    return similarity_components(corpus_table(spark, folder, "documents"))
