"""Numpy helpers and models against plain Python."""

import random

import numpy as np
import pyarrow as pa
import pytest

from radlens.llm import pretokens, quality_model, similarity_join, token_store, words
from radlens.llm.block_labeller import INPUTS, BlockLabeller
from radlens.llm.page_blocks import read_blocks

regex = pytest.importorskip("regex")
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def test_words_are_whole_and_hashed_by_content():
    texts = ["Ab ab AB", "", None, "é-9  x", "ab"]
    _, _, data, offsets = next(words.slices(pa.array(texts)))
    found = words.split_words(data, offsets, words.ALPHANUMERIC)
    assert found.counts().tolist() == [3, 0, 0, 3, 1]
    assert len(set(found.hashes[[0, 1, 2, 6]].tolist())) == 1 and len(set(found.hashes.tolist())) == 4


def test_pieces_equal_the_pattern():
    random.seed(1)
    parts = [*"ab'strevlmdD12 \n\t.!?é中　½", "'s", "'ll", "  "]
    texts = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(5000)]
    _, _, data, offsets = next(words.slices(pa.array(texts)))
    starts, raw = pretokens.piece_starts(data, offsets), data.tobytes()
    got = [raw[a:b].decode() for a, b in zip(starts, [*starts[1:], len(raw)])]
    assert got == [p for t in texts for p in PIECES.findall(t)]


def test_codes_round_trip_and_random_access():
    ids = np.random.default_rng(2).integers(0, 2**20, 3000)
    levels = token_store.split_codes(ids)
    assert (token_store.join_codes(levels) == ids).all()
    assert all(token_store.token_at(levels, i) == v for i, v in enumerate(ids))


def test_links_equal_brute_force():
    random_ = np.random.default_rng(3)
    base = random_.integers(1, 2**60, (6, 40)).astype(np.uint64)
    sets = []
    for i in range(150):
        own = base[i % 6].copy()
        own[random_.random(40) < random_.random() * 0.2] = random_.integers(1, 2**60)
        sets.append(np.unique(own))
    parent = list(range(150))

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for i in range(150):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    assert similarity_join.link_sets(sets, 85).tolist() == [root(i) for i in range(150)]


def test_linked_sets_share_a_band_at_every_threshold():
    for percent in range(1, 101):
        bands, hashes = similarity_join.band_shape(percent)
        assert (1 - (percent / 100) ** hashes) ** bands <= 1e-9
    assert similarity_join.band_shape(85) == (44, 6)


def test_pair_interactions_equal_the_double_sum():
    random_ = np.random.default_rng(4)
    model = quality_model.FactorizationMachine(0.5, random_.normal(size=9), random_.normal(size=(9, 3)))
    feature, value = np.array([1, 4, 7, 2]), random_.normal(size=4)
    pairs = sum(model.factors[feature[i]] @ model.factors[feature[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    assert np.isclose(model.logits(feature, value, np.array([0, 4]))[0], 0.5 + model.weights[feature] @ value + pairs)


def test_labeller_gradients_equal_differences():
    random_, model = np.random.default_rng(0), BlockLabeller()
    inputs, labels = random_.normal(size=(5, 3, INPUTS)), (random_.random((5, 3)) > 0.5) * 1.0
    mask = np.array([[1, 1, 1], [1, 1, 1], [1, 1, 0], [1, 0, 0], [1, 0, 0]], float)

    def loss():
        score = model.scores(inputs, mask)
        return -(np.log(np.where(labels > 0, score, 1 - score)) * mask).sum() / mask.sum()
    for name, gradient in model.gradients(inputs, mask, labels).items():
        at = tuple(random_.integers(n) for n in gradient.shape)
        weights, kept = model.weights[name], model.weights[name][at]
        weights[at] = kept + 1e-5
        above = loss()
        weights[at] = kept - 1e-5
        below = loss()
        weights[at] = kept
        assert np.isclose((above - below) / 2e-5, gradient[at], rtol=1e-3, atol=1e-8), name


def test_blocks_of_unclosed_and_hidden_markup():
    page = ("<title>no</title><nav><a href='x>y'>Home</a></nav><article><p>A &amp;  b<br>c<p><b>d</b> e<script>'</p>'</script></article>"
            "<!-- no --> end")
    assert [(b.text, "article" in b.path) for b in read_blocks(page)] == [("Home", False), ("A & b c", True), ("d e", True), ("end", False)]
    assert read_blocks("") == []


def test_icons_hide_no_text_behind_them():
    page = ("<p>a <svg-icon name='x'></svg-icon></p><p>b <svg class='i' viewBox=\"0 0 1 1\"/> c</p><template-view>d</template-view>"
            "<p>e <svg/> f <svg width='1'><path d='z'/><text>no</text></svg> g</p>")
    assert " ".join(b.text for b in read_blocks(page)) == "a b c d e f g"
