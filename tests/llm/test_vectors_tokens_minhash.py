"""Clustering, token alignment and MinHash against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random

import pytest

from adpulse.llm import centroids, minhash, token_alignment
from adpulse.llm.queries import shingle_set_duplicates, token_links, vector_clusters


def _saved(frame, folder, name):
    frame.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


# ---- clustering

def _plain_clusters(rows, k=8, rounds=10, dims=64):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    found = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(found))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for n in range(len(found)):
            mine = [v for (_, v), c in zip(kept, own) if c == n]
            if mine:
                found[n] = [sum(x) // len(mine) for x in zip(*mine)]
    placed = [(i, *reversed(nearest(v))) for i, v in kept]
    sums = [sum(d for _, c, d in placed if c == n) for n in range(len(found))]
    return sorted((i, c, d, sums[c], sum(sums), hashlib.sha256(",".join(map(str, found[c])).encode()).hexdigest()) for i, c, d in placed)


def test_clusters_equal_plain_lloyd(spark, tmp_path):
    rng = random.Random(5)
    middles = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(middles)]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [float("nan")] * 64), (2004, [None] * 64), (2005, [1e300] * 64 + [1.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    got = vector_clusters(spark, _saved(frame, tmp_path, "embeddings"))
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == _plain_clusters(rows)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_vectors(spark, n):
    frame = spark.createDataFrame([(None if i == 2 else i, [float(i)] * 64) for i in range(n)], "vec_id long, embedding array<float>")
    placed, found = centroids.clustered(frame)
    assert len(found) == n and sorted(r.distance for r in placed.collect()) == [0] * n


def test_few_vectors_are_compared_again():
    """On settled clusters the heaps leave most vectors alone."""
    import numpy as np
    rng = np.random.default_rng(2)
    middles = rng.integers(-2000, 2000, (4, 16))
    vectors = np.repeat(middles, 100, axis=0) + rng.integers(-50, 50, (400, 16))
    heaps, _ = centroids.advance(vectors, None, middles, np.zeros(4))
    moved = np.full(4, 20.0)
    due = sum(np.searchsorted(keys, m, side="right") for (keys, _), m in zip(heaps, moved))
    assert due == 0
    heaps, change = centroids.advance(vectors, heaps, middles + 1, moved)
    assert not change.any() and sum(len(k) for k, _ in heaps) == 400


# ---- token alignment

def _plain_alignment(rows):
    """Whole texts through the tokenizers, every link counted one by one."""
    from collections import Counter, defaultdict

    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = token_alignment._plain_bytes()
    docs = []
    for i, text in rows:
        found = (i, [], [], [])
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            bytes_a = [bytes(plain[c] for c in a.id_to_token(t)) for t in ids_a]
            bytes_b = [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in ids_b]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                ends = [{sum(map(len, part[:k + 1])) for k in range(len(part))} for part in (bytes_a, bytes_b)]
                cuts, groups = sorted(ends[0] & ends[1]), []
                for low, high in zip([0, *cuts], cuts):
                    sides = []
                    for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
                        at, side = 0, []
                        for t, p in zip(ids, parts):
                            if low <= at < high:
                                side.append(t)
                            at += len(p)
                        sides.append(side)
                    groups.append(sides)
                found = (i, ids_a, ids_b, groups)
        docs.append(found)
    links = [[(x, y) for left, right in groups for x in left for y in right] for *_, groups in docs]
    count = Counter(p for own in links for p in set(own))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    out = []
    for (i, ids_a, ids_b, groups), own in zip(docs, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((i, len(ids_a), len(ids_b), len(groups), len(own), sum(count[p] == highest[p[0]] for p in own), sum(count[p] for p in own),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return sorted(out, key=str)


def test_alignment_equals_whole_text_tokenizing(spark, tmp_path, monkeypatch):
    """Odd white space, scripts and control characters, over several merge levels."""
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    rng = random.Random(3)
    parts = ["the", "don't", "Straße", "naïve", "東京都", "мир", "1234567", "!!", "a\x1cb", "!\x1c", " ", "　", "\t", "\n", "", "", "  ", "<s>",
             "<|endoftext|>", "é", "ﬁ", "👩‍👩‍👧", "▁", "​", "====", "http://x.y/z?q=1", "\r\n", "\x85", "\x00", "of", "and"]
    rows = [(i, rng.choice([" ", " ", "", "\n"]).join(rng.choices(parts, k=rng.randint(1, 40)))) for i in range(300)]
    rows += [(None, "the the"), (7, "the end"), (7, "the end"), (500, None), (501, ""), (502, " "), (503, "   "), (504, "a "), (505, "x" * 5000), (506, " " * 3000)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, batch int").repartition(6)
    got = token_links(spark, _saved(frame, tmp_path, "documents"))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == _plain_alignment(rows)
    assert token_links(spark, _saved(frame.limit(0), tmp_path / "none", "documents")).count() == 0


# ---- MinHash

def _plain_components(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 85 * len(x | sets[j]):
                root[top(i)] = top(j)
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        lowest[top(i)] = min(doc, lowest.get(top(i), doc))
    return sorted((doc, len(sets[i]), lowest[top(i)], doc == lowest[top(i)]) for i, (doc, _) in enumerate(rows))


def _near_copies(rng, count):
    """Texts around the limit of similarity, made up from few words."""
    words = [f"w{k}" for k in range(300)]
    rows = []
    while len(rows) < count:
        base = rng.choices(words, k=rng.choice([3, 12, 60, 200, 900]))
        for _ in range(rng.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 50)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 7 % 10007, " ".join(copy)))
    return rows


@pytest.mark.parametrize("chunk", [minhash.CHUNK, 3])
def test_components_equal_comparing_all_pairs(spark, tmp_path, monkeypatch, chunk):
    monkeypatch.setattr(minhash, "CHUNK", chunk)
    rng = random.Random(chunk)
    rows = _near_copies(rng, 500) + [(20000, None), (20001, ""), (20002, "One two"), (20003, "one\ttwo"), (20004, "one two three"), (20005, " \n")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component long").repartition(5)
    got = shingle_set_duplicates(spark, _saved(frame, tmp_path, "documents"))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == _plain_components(rows)


def test_minhash_odd_rows(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f"), (9, "a b c d e f"), (9, "other words here"), (3, None)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted([(r.doc_id, r.component_id) for r in got.collect()], key=str) == sorted(
        [(None, None), (4, None), (9, None), (9, None), (9, 9), (3, 3)], key=str)
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
