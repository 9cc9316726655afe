"""Source mixing and sharding: totals, order, movement between shard counts, and odd rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadlens.llm import mixing, sharding


def fill(sizes, weights, total, most):
    """Targets by repeated resharing, in plain Python."""
    target, open_sources = dict.fromkeys(sizes, 0.0), set(sizes)
    while open_sources:
        left = total - sum(target[s] for s in sizes if s not in open_sources)
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        over = {s for s in open_sources if share[s] > most * sizes[s]}
        target |= {s: most * sizes[s] if s in over else share[s] for s in open_sources}
        if not over:
            break
        open_sources -= over
    return target


@pytest.mark.parametrize("bucket_rows", [50_000, 7])
def test_sources_reach_their_targets(make_docs, monkeypatch, bucket_rows):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", bucket_rows)
    docs = [(i, "w " * (1 + i * 7 % 23), "en", ["a", "b", "Z", None, "é"][min(i % 9, 4)]) for i in range(200)]
    rows = mixing.plan_mix(make_docs(docs), mixing.CURRICULUM, 1.5, 2).collect()
    assert len(rows) == len(docs)
    sizes = Counter()
    for _, text, _, source in docs:
        sizes[source] += len(text.split())
    names = ["Z", "a", "b", "é", None]
    expected = fill(sizes, dict(zip(names, [3, 1, 2, 3, 1])), 1.5 * sum(sizes.values()), 2)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert r.size == len(r.text.split()) and 0 <= r.taken <= 2 * r.size
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert [c.position for c in r.copies] == sorted(c.position for c in r.copies)
    assert all(abs(taken[s] - expected[s]) <= 1 for s in names)


def test_schedules_shape_the_order(make_docs):
    docs = make_docs([(i, "a b c d e", "en", ["early", "late"][i % 2]) for i in range(400)])
    plan = mixing.plan_mix(docs, [[4.0, 0.0], [0.0, 4.0]], 1.0, 1)
    order = [r.source for r in mixing.training_stream(plan).collect()]
    assert len(order) == 400
    # Falling and rising weight: three quarters of a source lie in its half of training.
    assert order[:200].count("early") == pytest.approx(150, abs=3)
    share = docs.select(*(mixing.due_time(F.lit(x), F.array(*map(F.lit, (0.0, 2.0, 2.0))), 2).alias(str(x)) for x in (0.0, 1 / 3, 1.0))).first()
    assert list(share) == pytest.approx([0, 0.5, 1])


def test_mixing_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows).withColumnRenamed("n_chars", "target")
    first, again = (sorted((r.text or "", r.taken) for r in mixing.plan_mix(docs, mixing.CURRICULUM, 1.5, 2).collect()) for _ in range(2))
    assert first == again and len(first) == len(odd_rows)
    assert mixing.training_stream(mixing.plan_mix(make_docs(odd_rows), mixing.CURRICULUM, 1.5, 2)).columns == make_docs([]).columns
    assert mixing.plan_mix(make_docs([]), mixing.CURRICULUM, 1.5, 2).count() == 0


def test_one_more_shard_only_receives_keys(spark):
    counts = (1, 2, 7, 8, 9, 40, 41)
    keys = spark.range(6000).select("id", *(sharding.jump_shard(F.col("id"), n).alias(f"n{n}") for n in counts)).collect()
    for a, b in ((1, 2), (7, 8), (8, 9), (40, 41)):
        assert all(r[f"n{b}"] in (r[f"n{a}"], b - 1) for r in keys)
        assert sum(r[f"n{b}"] != r[f"n{a}"] for r in keys) == pytest.approx(6000 / b, rel=0.25)
    for n in counts:
        assert max(Counter(r[f"n{n}"] for r in keys).values()) < 6000 / n * 1.5


@pytest.mark.parametrize("bucket_rows", [50_000, 2])
def test_slots_have_no_gaps(make_docs, odd_rows, monkeypatch, bucket_rows):
    monkeypatch.setattr(sharding, "SLOT_BUCKET_ROWS", bucket_rows)
    docs = make_docs(odd_rows + [(i, "text") for i in range(100, 160)]).withColumnRenamed("n_chars", "slot")
    slots = defaultdict(list)
    for r in sharding.assign_shards(docs, 3).collect():
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == len(odd_rows) + 60
    assert sharding.assign_shards(make_docs([]), 3).count() == 0


@pytest.mark.parametrize("bucket_rows", [50_000, 2])
def test_slots_follow_training_order(spark, make_docs, monkeypatch, tmp_path, bucket_rows):
    monkeypatch.setattr(sharding, "SLOT_BUCKET_ROWS", bucket_rows)
    docs = make_docs([(i, "a b c d e", "en", ["early", "late"][i % 2]) for i in range(300)])
    stream = mixing.training_stream(mixing.plan_mix(docs, [[4.0, 1.0], [1.0, 4.0]], 1.5, 2))
    stream.write.option("maxRecordsPerFile", 60).parquet(str(tmp_path / "mixed"))
    order = [r.doc_id for r in stream.collect()]
    slots = defaultdict(list)
    for r in corpus_pipeline.shard(spark, spark.read.parquet(str(tmp_path / "mixed")), "").orderBy("shard", "slot").collect():
        assert r.slot == len(slots[r.shard])
        slots[r.shard].append(r.doc_id)
    assert len(order) == sum(map(len, slots.values())) == 450
    for ids in slots.values():
        assert ids == [i for i in order if i in set(ids)]
