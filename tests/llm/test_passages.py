"""Repeated passages, lines and benchmark windows against brute force."""

import random

import numpy as np
import pytest

from leadlens.llm import decontaminate
from leadlens.llm.linededup import SPACE, drop_repeated_lines
from leadlens.llm.passages import BlindTrie, Slices, remove_repeated_passages, sort_suffixes


def random_texts(seed, alphabet="ab cé", count=40):
    rng = random.Random(seed)
    shared = ["".join(rng.choice(alphabet) for _ in range(rng.randint(30, 160))) for _ in range(6)]
    return ["".join(rng.choice([rng.choice(shared), "".join(rng.choice("xyz uvw") for _ in range(rng.randint(1, 60)))])
                    for _ in range(rng.randint(0, 5))) for _ in range(count)]


def without_repeats(docs, length):
    first, out = {}, []
    content = [(d, (t or "").encode()) for d, t in docs]
    for d, b in sorted((x for x in content if x[0] is not None), key=lambda x: x[0]):
        for i in range(len(b) - length + 1):
            first.setdefault(b[i: i + length], d)
    for d, b in content:
        gone = set()
        for i in range(len(b) - length + 1) if d is not None else ():
            if first[b[i: i + length]] < d:
                gone.update(range(i, i + length))
        out.append((d, len(b), bytes(x for i, x in enumerate(b) if i not in gone), sum(i - 1 not in gone for i in gone)))
    return sorted(out, key=repr)


def test_blind_trie_and_suffix_order():
    rng = random.Random(1)
    strings = [bytes(rng.choice(b"ab") for _ in range(9)) for _ in range(300)]
    trie = BlindTrie()
    for i, s in enumerate(strings):
        trie.add(s, i)
    classes = list(trie.classes())
    assert [strings[c[0]] for c in classes] == sorted(set(strings))
    assert all(len({strings[i] for i in c}) == 1 for c in classes)
    text = bytes(rng.choice(b"ab") for _ in range(400)) * 2
    starts = np.arange(len(text) - 50)
    order, number = sort_suffixes(text, starts, 50)
    windows = [text[i: i + 50] for i in order]
    assert windows == sorted(windows)
    assert len(set(windows)) == number[-1] + 1 == len(set(zip(windows, number.tolist())))


def test_slices_cover_every_start_once(monkeypatch):
    texts = [t.encode() for t in random_texts(4)] + [b"", b"a" * 300]
    found = Slices(texts, 50)
    starts = sorted((t, s + k) for t, s, n in zip(found.text.tolist(), found.start.tolist(), found.count.tolist()) for k in range(n))
    assert starts == [(i, s) for i, t in enumerate(texts) for s in range(len(t) - 49)]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_brute_force(make_docs, odd_rows, seed):
    docs = [(i % 37, t) for i, t in enumerate(random_texts(seed))] + [(None, random_texts(seed)[1])]
    docs += [r[:2] for r in odd_rows if len(r[1] or "") < 1000] if seed == 1 else []
    found = remove_repeated_passages(make_docs(docs)).collect()
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in found), key=repr) == without_repeats(docs, 50)


def test_passages_of_an_empty_table(make_docs):
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_lines_shared_by_many_documents_stay_in_the_last(make_docs, odd_rows):
    line, other = "this line is long enough to be counted, and common", "another line of more than forty characters, rarer"
    docs = [(i, f"head {i}\n  {line.upper() if i % 2 else line}\t\n{other if i < 13 else ''}") for i in range(10, 16)] + [(10, f"{line}\n{line}"), (None, line)]
    found = {(r.doc_id, r.text): (r.n_lines, r.n_dropped) for r in drop_repeated_lines(make_docs(docs)).collect()}
    keys = {(d, k.strip(SPACE).lower()) for d, t in docs if d is not None for k in t.split("\n")}
    assert sum(k == line for _, k in keys) == 6 and sum(k == other for _, k in keys) == 3
    for doc_id, text in docs:
        lines = text.split("\n")
        kept = [x for x in lines if doc_id in (None, 15) or x.strip(SPACE).lower() != line]
        assert found[doc_id, "\n".join(kept)] == (len(lines), len(lines) - len(kept))
    assert drop_repeated_lines(make_docs(odd_rows)).count() == len(odd_rows)
    assert drop_repeated_lines(make_docs([])).count() == 0


def brute_hits(text, items, size):
    words, hit, ids = decontaminate.words_of(text), set(), set()
    for item_id, item in items:
        own = decontaminate.words_of(item)
        for i in range(max(len(own) - size, 0) + 1 if own else 0):
            window = own[i: i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at: at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.update([] if item_id is None else [str(item_id)])
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("block_bytes", [1 << 24, 60])
def test_benchmark_windows_match_brute_force(spark, make_docs, odd_rows, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK_BYTES", block_bytes)
    rng = random.Random(9)
    items = [(i, " ".join(rng.choice("abcdefgh") for _ in range(n))) for i, n in enumerate([14, 12, 10, 3, 4, 11])] + [(7, None), (8, " - "), (None, "q r s t u v w x y z"), (2, "k l m n")]
    docs = [(i, " ".join(rng.choice([rng.choice("abcdefgh"), rng.choice(items[:6])[1].upper(), "Z, Q-r s t u v w x y z"]) for _ in range(6))) for i in range(30)]
    docs += [r[:2] for r in odd_rows]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.mark_contamination(make_docs(docs), benchmark)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()), key=repr) == sorted(
        ((d, *brute_hits(t, items, 10)) for d, t in docs), key=repr)


def test_clean_documents_are_returned_unchanged(spark, make_docs, odd_rows, as_set):
    docs = make_docs(odd_rows).withColumnRenamed("n_chars", "n_hit")
    benchmark = spark.createDataFrame([(1, "plain text of some ten words")], "item_id long, text string")
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert as_set(clean) == as_set(docs.where("doc_id is null or doc_id <> 1"))
    assert as_set(decontaminate.drop_contaminated(docs, benchmark.limit(0))) == as_set(docs)
