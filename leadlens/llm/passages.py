"""Repeated passages across documents, found by sorting text suffixes, and removed byte by byte.

A string of LENGTH bytes is repeated if it also starts in a document with a smaller id. To sort suffixes
on many machines, each is sent where its anchor leads: the least hash among its 20-byte strings. Equal
strings have equal anchors, and neighbouring suffixes mostly share one, so they travel together as
one slice of text. Slices are first compared by hashes of anchor and content, without their text: what is
equal as a whole, or has an anchor of its own, is settled there. Only slices that share an anchor but
differ, as at the edges of a repeated passage, are sent as text and sorted.

Where suffixes meet they are ordered deep-shallow: a multikey quicksort looks at a shallow prefix, eight bytes
at a time, and blind tries order the groups that still agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.shared import whole_keys
from leadlens.sources.tables import read_table

GRAM = 20
#: Bytes whose suffixes are hashed at once; positions take the low bits of a key.
PIECE, PLACE_BITS = 1 << 20, 24
PLACE = np.uint64((1 << PLACE_BITS) - 1)
SHALLOW = 16
#: Documents whose texts a task looks at together, about.
GROUP_DOCS = 1000


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number that sorts like them."""
    x = text.astype(np.uint64)
    for have in (1, 2, 4):
        x = (x[:-have] << np.uint64(8 * have)) | x[have:]
    return x


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, .. modulo 2 ** 64."""
    found = np.full(count, np.uint64(base))
    found[0] = 1
    return np.multiply.accumulate(found)


BASE = 0x9E3779B97F4A7C15
UP, DOWN = (powers(b, 2 * PIECE) for b in (BASE, pow(BASE, -1, 1 << 64)))


class Slices:
    """Runs of neighbouring suffixes with one anchor.

    Arrays of text number, first start, number of starts, anchor (40 bits) and content hash (48 bits).
    """

    def __init__(self, texts: list[bytes], length: int):
        parts = [self._of(piece, length) for piece in self._pieces(texts, length)] or [np.empty((5, 0), np.int64)]
        self.text, self.start, self.count, self.anchor, self.content = np.concatenate(parts, axis=1)

    def ids(self) -> np.ndarray:
        """Anchor and content in one number, to name a slice within its document."""
        return (self.anchor.astype(np.uint64) * np.uint64(BASE) ^ self.content.astype(np.uint64)).view(np.int64)

    @staticmethod
    def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
        """Texts put together up to PIECE bytes; longer ones are cut, with an overlap of length - 1."""
        held, size = [], 0
        for number, text in enumerate(texts):
            for at in range(0, max(len(text) - length + 1, 0), PIECE):
                part = text[at: at + PIECE + length - 1]
                if held and size + len(part) > PIECE:
                    yield held
                    held, size = [], 0
                held.append((number, at, part))
                size += len(part)
        if held:
            yield held

    @staticmethod
    def _of(piece: list[tuple[int, int, bytes]], length: int) -> np.ndarray:
        words = words_at(np.frombuffer(b"".join(p[2] for p in piece), np.uint8))
        grams = np.zeros(len(words) - GRAM + 8, np.uint64)
        for at in (*range(0, GRAM - 8, 8), GRAM - 8):
            grams = (grams ^ words[at: at + len(grams)]) * np.uint64(0xD6E8FEB86659FD93)
            grams ^= grams >> np.uint64(32)
        # Least hash of the grams inside each string; the earliest place wins ties.
        least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, need = 1, length - GRAM + 1
        while width < need:
            step = min(width, need - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        ends = np.cumsum([len(p[2]) for p in piece])
        firsts = np.concatenate([[0], ends[:-1]])
        marks = np.zeros(len(least) + length, np.int8)
        marks[firsts] += 1
        marks[ends - length + 1] -= 1
        inside = np.cumsum(marks, dtype=np.int8)[: len(least)] > 0  # the string ends in the text it starts in
        new = inside.copy()
        new[1:] &= ((least[1:] & PLACE) != (least[:-1] & PLACE)) | ~inside[:-1]
        begin = np.flatnonzero(new)
        seen = np.cumsum(inside)
        count = np.diff(np.append(seen[begin], seen[-1] + 1))
        part = np.searchsorted(ends, begin, side="right")
        numbers, offsets = (np.array([p[k] for p in piece], np.int64) for k in (0, 1))
        # Content hash: mixed words times rising powers, summed over the slice and shifted back to its start.
        mixed = (words ^ (words >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        total = np.concatenate([[np.uint64(0)], np.cumsum((mixed ^ (mixed >> np.uint64(32))) * UP[: len(words)], dtype=np.uint64)])
        content = (total[begin + count + length - 8] - total[begin]) * DOWN[begin]
        content = (content ^ (content >> np.uint64(33))) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(16)
        return np.stack([numbers[part], begin - firsts[part] + offsets[part], count, (least[begin] >> np.uint64(PLACE_BITS)).astype(np.int64), content.astype(np.int64)])


class BlindTrie:
    """Orders strings of one length; nodes hold only the place and the bytes in which strings differ."""

    def __init__(self):
        self.root: list | None = None  # a branch [place, {byte: node}] or a leaf [string, members, None]

    def add(self, string: bytes, member: int) -> None:
        node = self.root
        if node is None:
            self.root = [string, [member], None]
            return
        while len(node) == 2:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        other = node[0]
        if other == string:
            node[1].append(member)
            return
        low, high = 0, len(string)  # the first difference lies in [low, high)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if other[:middle] == string[:middle] else (low, middle)
        above, node = None, self.root
        while len(node) == 2 and node[0] < low:
            above, node = node, node[1][string[node[0]]]
        leaf = [string, [member], None]
        if len(node) == 2 and node[0] == low:
            node[1][string[low]] = leaf
            return
        branch = [low, {other[low]: node, string[low]: leaf}]
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch

    def classes(self) -> Iterator[list[int]]:
        """Members of equal strings together, in the strings' order."""
        stack = [self.root] if self.root else []
        while stack:
            node = stack.pop()
            if len(node) == 2:
                stack += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                yield node[1]


def sort_suffixes(text: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes from `starts` by their first `length` bytes, and a number for each distinct string.

    Numbers follow the order and are returned in it. `length` is at least SHALLOW, and no start is nearer than that to the end.
    """
    words = words_at(np.frombuffer(text + bytes(8), np.uint8))
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        word = words[starts[order] + depth]
        step = np.lexsort((word, group))
        order, group, word = order[step], group[step], word[step]
        group = np.cumsum(np.concatenate([[0], (group[1:] != group[:-1]) | (word[1:] != word[:-1])])) if len(order) else group
    cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(order) else np.empty(0, np.int64)
    new = np.zeros(len(order), np.int64)
    new[cuts[:-1]] = 1
    tied = np.flatnonzero(np.diff(cuts) > 1)
    for first, last in zip(cuts[tied].tolist(), cuts[tied + 1].tolist()):
        trie, members = BlindTrie(), order[first:last].tolist()
        for member, start in zip(members, starts[members].tolist()):
            trie.add(text[start + SHALLOW: start + length], member)
        at = first
        for same in trie.classes():
            order[at: at + len(same)] = same
            new[at] = 1
            at += len(same)
    return order, np.cumsum(new) - 1


def text_bytes(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in texts]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def narrow(values: np.ndarray, width: int) -> bytes:
    """Numbers in `width` bytes each."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def widen(data: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return wide.view("<i8").ravel()


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flags of the rows that differ from the row before in some column."""
    return np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]) if len(columns[0]) else np.empty(0, bool)


def by_group(owner: np.ndarray, ids: np.ndarray, groups: int, settled: bool) -> pd.DataFrame:
    """Slices (by owner and name) as one row for each group of documents."""
    order = np.lexsort((owner, owner % groups))
    owner, ids = owner[order], ids[order]
    cuts = np.append(np.flatnonzero(changes(owner % groups)), len(owner)).tolist()
    rows = [(owner[a] % groups, settled, *pack_owners(owner[a:b]), ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
    return pd.DataFrame(rows, columns=["group", "settled", "owners", "counts", "ids"])


def pack_owners(owner: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted owners as their distinct values and how often each occurs."""
    own, counts = np.unique(owner, return_counts=True)
    return own.tobytes(), counts.astype("<u2" if len(owner) < 1 << 16 else "<u4").tobytes()


def unpack_owners(owners: bytes, counts: bytes) -> np.ndarray:
    return np.repeat(np.frombuffer(owners, np.int64), np.frombuffer(counts, f"<u{len(counts) * 8 // len(owners)}"))


def compare_slices(docs: DataFrame, length: int, parts: int, groups: int) -> DataFrame:
    """Compare the slices of all documents by hashes: (group, settled, owners, counts, ids).

    Settled slices are wholly in a smaller document. The others are the first of their kind but share their
    anchor with different ones of other documents. A task settles what repeats among its own documents
    and sends each kind of slice on once, so that one found in a large share of all documents costs a row per task.
    """
    buckets = 4 * parts

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = Slices(text_bytes(frame["text"]), length)
            if not len(found.text):
                continue
            owner, ids = frame["doc_id"].to_numpy(np.int64)[found.text], found.ids()
            order = np.lexsort((owner, found.content, found.anchor))
            owner, ids, anchor, content = owner[order], ids[order], found.anchor[order], found.content[order]
            new = changes(anchor, content)
            later = owner > owner[new][np.cumsum(new) - 1]
            yield by_group(owner[later], ids[later], groups, True)
            owner, anchor, content = owner[new], anchor[new], content[new]
            order = np.lexsort((owner, anchor % buckets))
            owner, anchor, content = owner[order], anchor[order], content[order]
            cuts = np.append(np.flatnonzero(changes(anchor % buckets)), len(anchor)).tolist()
            rows = [(anchor[a] % buckets, *pack_owners(owner[a:b]), narrow(anchor[a:b], 5), narrow(content[a:b], 6)) for a, b in zip(cuts, cuts[1:])]
            yield pd.DataFrame(rows, columns=["bucket", "owners", "counts", "anchors", "contents"])

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = []
        for frame in frames:
            known = frame["bucket"].isna()
            yield frame.loc[known, ["group", "settled", "owners", "counts", "ids"]]
            for owners, counts, anchors, contents in frame.loc[~known, ["owners", "counts", "anchors", "contents"]].itertuples(index=False):
                sent.append((unpack_owners(owners, counts), widen(anchors, 5), widen(contents, 6)))
        if sent:
            owner, anchor, content = (np.concatenate(x) for x in zip(*sent))
            sent.clear()
            order = np.lexsort((owner, content, anchor))
            owner, anchor, content = owner[order], anchor[order], content[order]
            ids = (anchor.astype(np.uint64) * np.uint64(BASE) ^ content.astype(np.uint64)).view(np.int64)
            new, among = changes(anchor, content), np.cumsum(changes(anchor)) - 1
            later = owner > owner[new][np.cumsum(new) - 1]
            yield by_group(owner[later], ids[later], groups, True)
            owner, ids, among = owner[new], ids[new], among[new]
            low, high = np.full(among[-1] + 1, np.iinfo(np.int64).max), np.full(among[-1] + 1, np.iinfo(np.int64).min)
            np.minimum.at(low, among, owner)
            np.maximum.at(high, among, owner)
            mixed = (low < high)[among]
            yield by_group(owner[mixed], ids[mixed], groups, False)

    kind = "group long, settled boolean, owners binary, counts binary, ids binary"
    columns = ["group", "settled", "owners", "counts", "ids", "bucket", "anchors", "contents"]
    sent = docs.select("doc_id", "text").mapInPandas(lambda frames: (f.reindex(columns=columns) for f in hashes(frames)),
                                                     f"{kind}, bucket int, anchors binary, contents binary")
    return sent.repartition(parts, F.coalesce("bucket", F.col("group") % buckets)).mapInPandas(meet, kind)


def repeated_starts(texts: DataFrame, found: DataFrame, length: int, parts: int) -> DataFrame:
    """Places where repeated strings start: (doc_id, text_hash, starts, counts), several rows a document.

    Takes (group, doc_id, text) and what `compare_slices` found.
    """
    kind = "doc_id long, text_hash long, starts array<int>, counts array<int>"

    def cut(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor", "doc_id", "text_hash", "starts", "counts", "piece"]
        texts = texts[texts["doc_id"].notna()]
        if texts.empty or found.empty:
            return pd.DataFrame(columns=columns)
        content, doc_ids = text_bytes(texts["text"]), texts["doc_id"].to_numpy(np.int64)
        hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in content], np.uint64).view(np.int64)
        slices = Slices(content, length)

        def named(owner: np.ndarray, ids: np.ndarray) -> np.ndarray:
            return ids ^ (owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)

        names, sent = named(doc_ids[slices.text], slices.ids()), []
        settled, mixed = (np.isin(names, np.concatenate([np.empty(0, np.int64), *(
            named(unpack_owners(r.owners, r.counts), np.frombuffer(r.ids, np.int64)) for r in found.itertuples() if r.settled == x)])) for x in (True, False))
        # Neighbouring settled slices make one run of starts.
        text, start, count = slices.text[settled], slices.start[settled], slices.count[settled]
        new = np.flatnonzero(changes(text, start - np.cumsum(count) + count))
        if len(new):
            total, cuts = np.add.reduceat(count, new), np.append(np.flatnonzero(changes(text[new])), len(new)).tolist()
            for a, b in zip(cuts, cuts[1:]):
                i = text[new[a]]
                sent.append((-1 - i, doc_ids[i], hashes[i], start[new[a:b]], total[a:b], None))
        for i, s, n, anchor in zip(*(x[mixed].tolist() for x in (slices.text, slices.start, slices.count, slices.anchor))):
            sent.append((anchor, doc_ids[i], hashes[i], (s,), (n,), content[i][s: s + n + length - 1]))
        return pd.DataFrame(sent, columns=columns)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_keys(frames, "anchor"):
            settled = frame["piece"].isna().to_numpy()
            yield frame.loc[settled, ["doc_id", "text_hash", "starts", "counts"]]
            frame = frame[~settled]
            if frame.empty:
                continue
            counts = np.array([n[0] for n in frame["counts"]])
            base = np.concatenate([[0], np.cumsum(counts + length - 1)[:-1]])
            of = np.repeat(np.arange(len(frame)), counts)
            starts = base[of] + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            order, string = sort_suffixes(b"".join(frame["piece"]), starts, length)
            owner = frame["doc_id"].to_numpy(np.int64)[of[order]]
            least = np.minimum.reduceat(owner, np.flatnonzero(np.diff(string, prepend=-1)))
            repeated = np.zeros(len(of), bool)
            repeated[order] = least[string] < owner
            rows = []
            for i, flags in enumerate(np.split(repeated, np.cumsum(counts)[:-1])):
                if flags.any():
                    at, long = runs(flags)
                    rows.append((frame["doc_id"].iat[i], frame["text_hash"].iat[i], (at + frame["starts"].iat[i][0]).tolist(), long.tolist()))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "starts", "counts"])

    slices = texts.groupBy("group").cogroup(found.groupBy("group")).applyInPandas(cut, f"anchor long, {kind}, piece binary")
    return slices.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInPandas(judge, kind)


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte inside a string of `length` bytes that also starts in a document with a smaller id.

    Returns doc_id, n_bytes, kept (the remaining bytes together; a cut may fall inside a character) and
    removed (start and end of each maximal removed run). Whole texts are compared as UTF-8, and only as they came in. Null texts
    are empty. Rows that share an id do not count as repeats of each other. Documents without an id neither
    lose text nor take any.
    """
    if not GRAM <= length <= PIECE:
        raise ValueError(f"length must lie between {GRAM} and {PIECE}")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = docs.count() // GROUP_DOCS * 2 + 1
    group = F.pmod(F.coalesce("doc_id", F.crc32("text"), F.lit(0)), F.lit(groups)).alias("group")
    rows = docs.select(group, "doc_id", "text")
    found = compare_slices(rows.where("doc_id is not null"), length, parts, groups)
    places = repeated_starts(rows, found, length, parts).withColumn("group", F.pmod("doc_id", F.lit(groups)))

    def remove(texts: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        out, of = [], {k: (np.concatenate(v["starts"].to_list()), np.concatenate(v["counts"].to_list())) for k, v in places.groupby(["doc_id", "text_hash"])}
        for doc_id, text in zip(texts["doc_id"], text_bytes(texts["text"])):
            found = of.get((doc_id, np.uint64(xxhash.xxh3_64_intdigest(text)).view(np.int64))) if of else None
            removed = []
            if found:
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, found[0], 1)
                np.add.at(edges, found[0] + found[1] + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                at, long = runs(gone)
                removed = [{"start": s, "end": s + n} for s, n in zip(at.tolist(), long.tolist())]
            out.append((doc_id, len(text), np.frombuffer(text, np.uint8)[~gone].tobytes() if removed else text, removed))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "kept", "removed"]).astype({"doc_id": "Int64"})

    # The texts are shuffled once, by group, for this step and the one before.
    return (rows.groupBy("group").cogroup(places.groupBy("group"))
            .applyInPandas(remove, "doc_id long, n_bytes long, kept binary, removed array<struct<start: int, end: int>>"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document without the 50-byte strings that documents before it hold."""
    found = remove_repeated_passages(read_table(spark, root, "documents"))
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", lengths.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
