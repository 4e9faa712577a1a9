"""Spelling variants, centroid clusters and near-duplicate vectors against brute force.

All words and vectors are made up for these tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tickloom.llm import clustering, near_vectors, spelling

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def spellings_by_brute_force(docs):
    counts = Counter()
    for doc_id, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            key = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            at = key % len(word)
            counts[word if key % 97 else word[:at] + word[at + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = {}
    for word, n in counts.items():
        near = {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for k in (0, 1) for c in ["", *LETTERS]} - {word}
        near = [w for w in near if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        found[word] = (form, n, len(near), counts.get(form))

    def root(word):
        return root(found[word][0]) if found[word][0] else word

    return {w: (form, root(w), *rest) for w, (form, *rest) in found.items()}


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(1)
    words = ["".join(rnd.choices("abé", k=rnd.randrange(4, 9))) for _ in range(150)] + ["Überzug", "ÜBERZUG", "naïve×"]
    docs = [(i, " ".join(rnd.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=400))) for i in range(25)]
    long = "".join(rnd.choices("ab", k=3000))  # one word longer than any batch of places
    docs += [(100 + i, f"{long}, {long} {long[:1500]}x{long[1501:]}") for i in range(6)]
    docs.append((50, "mirabo " * 20 + "miraba " * 8 + "mirbba " * 3))  # the last leads to the first over the second
    return docs + [(3, docs[3][1]), (None, "zweimal zweimal zweimal"), (200, None), (201, ""), (202, "1 漢字 \n")]


def test_spelling_variants_equal_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "NODE_STATES", 20)
    monkeypatch.setattr(spelling, "PIECE_BYTES", 100)
    rows = spark.createDataFrame([(i, t, "x", 0) for i, t in texts], "doc_id long, text string, word string, n int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(rows).collect()}
    assert got == spellings_by_brute_force(texts)
    assert got["mirbba"][:2] == ("miraba", "mirabo")


def vector_table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, embedding array<double>, cluster string, id int")


def test_clusters_equal_brute_force(spark):
    random_numbers = np.random.default_rng(2)
    vectors = np.round(random_numbers.standard_normal((300, 6)), 1)  # coarse, so that distances tie
    vectors[200:230] = vectors[7]
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    table = vector_table(spark, [*enumerate(vectors.tolist()), *odd]).repartition(5)
    numbers = np.floor(vectors * 256).astype(int)
    drawn = sorted(range(300), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]
    centroids = numbers[drawn]
    for last in (False, False, False, True):
        distances = ((numbers[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for k in range(12):
            if not last and (nearest == k).any():
                centroids[k] = numbers[nearest == k].sum(axis=0) // (nearest == k).sum()
    distance = distances.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = {i: (nearest[i], distance[i], distance[nearest == nearest[i]].sum(), distance.sum(), digests[nearest[i]])
                for i in range(300)}
    got = clustering.cluster_vectors(table, k=12, rounds=3, components=6).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == expected and len(got) == 300


def test_a_vector_on_the_plane_goes_to_the_smaller_number():
    winner, distance = clustering.Tournament(np.array([[9, 9], [0, 0], [4, 0]])).nearest(np.array([[2, 0], [3, 0], [2, 5]]))
    assert winner.tolist() == [1, 2, 1] and distance.tolist() == [4, 1, 29]


def links_by_brute_force(vectors, least=0.95):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= least
    component = np.arange(len(vectors))
    while (lower := np.where(near, component[None], len(vectors)).min(axis=1)).tolist() != component.tolist():
        component = lower
    return near.sum(axis=1) - 1, component


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 60)
    random_numbers = np.random.default_rng(3)
    base = random_numbers.standard_normal((400, 32))
    near = base[:200] + 0.15 * random_numbers.standard_normal((200, 32))
    crowd = base[9] + 0.05 * random_numbers.standard_normal((250, 32))
    vectors = np.vstack([base, near, crowd, np.repeat(base[20:21], 100, axis=0), 3 * base[30:31]])
    odd = [(5000, None), (5001, []), (5002, [0.0] * 32), (5003, [float("nan")] * 32), (5004, [None] * 32), (None, base[0].tolist()),
           (5005, [1.0, 2.0]), (5006, [1.0, 2.0])]
    got = near_vectors.group_near_vectors(vector_table(spark, [*enumerate(vectors.tolist()), *odd])).collect()
    assert len(got) == len(vectors) + len(odd)
    by_id = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got}
    assert [by_id[i] for i in range(5000, 5005)] == [(0, i, True) for i in range(5000, 5005)]
    assert by_id[None] == (0, None, True) and by_id[5006] == (1, 5005, False)
    n_links, component = links_by_brute_force(vectors)
    found = np.array([by_id[i][0] for i in range(len(vectors))])
    assert (found <= n_links).all() and found.sum() >= 0.995 * n_links.sum()
    assert np.mean([by_id[i][1] == component[i] for i in range(len(vectors))]) >= 0.99


def test_learned_rotation_keeps_lengths_and_balances_bits():
    units = near_vectors.unit_rows(np.random.default_rng(4).standard_normal((3000, 16)) * np.linspace(0.5, 3, 16))
    rotation = near_vectors.learned_rotation(units, np.random.default_rng(5))
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs((units @ rotation >= 0).mean(axis=0) - 0.5).max() < 0.1


def test_empty_tables_have_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = vector_table(spark, [])
    results = [spelling.group_spellings(docs), clustering.cluster_vectors(vectors), near_vectors.group_near_vectors(vectors)]
    assert [r.count() for r in results] == [0, 0, 0]
