"""Tokenizer alignment against a plain Python version."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from radlens.llm import token_alignment
from radlens.llm.tables import new_folder

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
# made up for the test: odd, repeated and long texts, names of special tokens, characters that A and B cut differently
TEXTS = ["The quick brown fox, naïve café!", "The quick brown fox, naïve café!", None, "", " ", "a▁b", "<|endoftext|> and </s> <0x41>",
         "日本語のテキスト 🙂🙂", "tab\tand\r\n\n\nlines   here", "x" * 3000 + " unbelievablyinterconnectedness " * 50, "0123456789 3.14159"]


def expected(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{token_alignment.LEVEL_FILE}")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECE_FILE}")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    back = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
    rows, linked = [], []
    for text in texts:
        coded = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(back[c] for c in t)) for i, t in zip(coded.ids, coded.tokens)]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        ends = [list(np.cumsum([len(t) for _, t in side])) for side in (a, b)]
        common = sorted({*ends[0]} & {*ends[1]})
        groups = [tuple([i for (i, _), e in zip(side, at) if low < e <= high] for side, at in zip((a, b), ends))
                  for low, high in zip([0, *common], common)]
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        rows.append([len(a), len(b), len(groups), hashlib.sha256(written.encode()).hexdigest() if a else ""])
        linked.append(links)
    counts, best = Counter(p for links in linked for p in links), defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(n_a, n_b, n_groups, sum(links.values()), sum(n for p, n in links.items() if counts[p] == best[p[0]]),
             sum(n * counts[p] for p, n in links.items()), digest) for (n_a, n_b, n_groups, digest), links in zip(rows, linked)]


def align(docs):
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(docs, f"{folder}/{token_alignment.LEVEL_FILE}", f"{folder}/{token_alignment.PIECE_FILE}")


def test_equals_plain_python(spark):
    folder = new_folder(spark, "test-aligned")
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, block string, pairs int").repartition(3).write.parquet(folder)
    got = {r[0]: tuple(r)[1:] for r in align(spark.read.parquet(folder)).collect()}
    assert [got[i] for i in range(len(TEXTS))] == expected(TEXTS)
    assert got[0][0] > 0 and got[5][0] == 0


def test_parts_of_a_block_give_the_same(monkeypatch):
    import pyarrow as pa
    files = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in (token_alignment.LEVEL_FILE, token_alignment.PIECE_FILE)]
    texts = pa.array([t or "" for t in TEXTS])
    whole = token_alignment._align_block(texts, *files)
    monkeypatch.setattr(token_alignment, "PART_BYTES", 20)
    parts = token_alignment._align_block(texts, *files)
    assert all(whole[name].tolist() == parts[name].tolist() for name in whole)


def test_large_groups_of_repeated_tokens():
    # one group of 400 by 300 tokens, and one of 1 by 1
    a, b = np.array([5, 6] * 200 + [7]), np.array([8] * 300 + [9])
    keys, links = token_alignment.linked_pairs(a, b, np.array([0] * 400 + [1]), np.array([0] * 300 + [1]), np.zeros(401, np.int64))
    pairs = [(int(k) >> token_alignment.ID_BITS, int(k) & ((1 << token_alignment.ID_BITS) - 1)) for k in keys]
    assert dict(zip(pairs, links.tolist())) == {(5, 8): 60_000, (6, 8): 60_000, (7, 9): 1}


def test_empty_table(spark):
    assert align(spark.createDataFrame([], "doc_id long, text string")).count() == 0
