"""SimHash groups and embedding groups against brute force, and the helpers they share."""

import random

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from leadlens.llm import simhash
from leadlens.llm.embeddings import near_duplicate_vectors
from leadlens.llm.shared import components, forest, whole_keys


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_whole_keys_never_split_a_key():
    keys = [1, 1, 2, 2, 2, 3, 5, 5, 5, 5, 6]
    for size in (1, 2, 3, 4, 11):
        frames = [pd.DataFrame({"k": keys[i: i + size]}) for i in range(0, len(keys), size)]
        out = [f["k"].tolist() for f in whole_keys(frames, "k")]
        assert sum(out, []) == keys
        assert all(a[-1] != b[0] for a, b in zip(out, out[1:]))


def test_forest_and_components_match_brute_force(spark):
    rng = random.Random(3)
    linked = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    nodes = {n for pair in linked for n in pair}
    expected = {n: c for n, c in smallest_reachable(nodes, linked).items() if n != c}
    child, root = forest(*(np.array(x, np.int64) for x in zip(*linked)))
    assert dict(zip(child.tolist(), root.tolist())) == expected
    found = components(spark.createDataFrame(linked, "a long, b long"))
    assert {r.node: r.component for r in found.collect() if r.node != r.component} == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i: i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_follow_their_definition(spark, odd_rows):
    for text in [r[1] for r in odd_rows] + ["Ä b C d É", "one", "A b c D e f g"]:
        assert simhash.text_fingerprint(text, 4) == simhash.text_fingerprint(text, 4, piece=7) == plain_fingerprint(text)
    assert spark.range(1).select(F.xxhash64(F.lit("a b"))).first()[0] == np.uint64(xxhash.xxh64_intdigest(b"a b", 42)).view(np.int64)


@pytest.mark.parametrize("hot_value", [20_000, 3])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, hot_value):
    monkeypatch.setattr(simhash, "HOT_VALUE", hot_value)
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(150)]
    prints = set(base)
    for fp in base[:60]:
        for _ in range(4):
            prints.add(fp ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    prints = sorted(np.array(list(prints), np.uint64).view(np.int64).tolist())
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4)
    expected, found = smallest_reachable(prints, near), smallest_reachable(prints, [tuple(r) for r in links.collect()])
    assert found == expected


def test_thresholds_add_up_to_the_pigeonhole_bound():
    rng = np.random.default_rng(1)
    bits = (rng.random((4000, 64)) < 0.5).astype(float)
    for n in (4000, 10**6, 10**9):
        plan = simhash.allocate(n, bits.T @ bits * n / 4000, 4)
        assert sorted(b for group, _ in plan for b in group) == list(range(64))
        assert sum(t for _, t in plan) == 4 - len(plan) + 1


def test_near_duplicate_documents_go(make_docs, odd_rows):
    kept = simhash.drop_near_duplicates(make_docs(odd_rows))
    rows = [tuple(r) for r in kept.collect()]
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = [r[0] for r in rows]
    assert 4 in ids and 5 not in ids  # copies of a long text
    assert 2 in ids and 3 not in ids and 6 not in ids  # texts without words are one group
    assert sorted(r[1] for r in rows if r[0] == 7) == ["same id, other text", "same row"]
    assert any(r[0] is None and r[1] == "a text without an id" for r in rows)
    assert simhash.drop_near_duplicates(make_docs([])).count() == 0


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 24))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 24)) * 0.12, base[:5], base[:5] * 3]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = [(i, j) for i in range(len(unit)) for j in range(i) if unit[i] @ unit[j] >= 0.95]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] + [1.0] * 23), (903, [None] + [1.0] * 23), (904, [1.0, 2.0]), (905, [float("inf")] * 24)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    expected = smallest_reachable(range(len(unit)), near)
    assert {i: found[i].component_id for i in expected} == expected
    assert all(found[i].n_links == sum(i in pair for pair in near) for i in expected)
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_each_length_are_linked(spark):
    rows = [(k, [1.0, k / 10, 0.5]) for k in range(6)] + [(10, [3.0, 4.0]), (11, [6.0, 8.0]), (12, [4.0, -3.0])]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert (found[10].n_links, found[11].n_links, found[12].n_links) == (1, 1, 0)
    assert (found[11].component_id, found[12].component_id, found[1].component_id) == (10, 12, 0)
