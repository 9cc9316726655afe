"""Source divergence audit: how the words of each source differ from those of its language and of other sources.

Documents are counted inside Arrow: texts are lower-cased, split, dictionary-encoded and grouped without becoming
Python strings. Spark adds the partial counts up and deals the words of each language to shards; a shard holds
its words as one column of counts for each source, and works out their part of every divergence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.shared import BATCH_BYTES
from leadlens.session import materialize
from leadlens.sources.tables import read_table

#: What separates words: all ASCII characters but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Counts (words times sources) that a shard holds at most, about.
SHARD_CELLS = 1 << 22
COUNTED = "lang string, source string, term string, n long, docs long"
FOUND = "lang string, source string, part string, item string, value long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word in each (lang, source), and the documents that hold it."""
    for batch in batches:
        rows = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            words = pc.split_pattern_regex(pc.ascii_lower(part["text"]), SEPARATORS)
            terms = words.flatten().dictionary_encode()
            in_document = pa.table({"row": pc.list_parent_indices(words), "term": terms.indices}).group_by(["row", "term"], use_threads=False)
            in_document = in_document.aggregate([([], "count_all")])
            group = pa.table({"lang": part["lang"].dictionary_encode().indices, "source": part["source"].dictionary_encode().indices})
            held = group.take(in_document["row"]).append_column("term", in_document["term"]).append_column("n", in_document["count_all"])
            counted = held.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
            text = terms.dictionary.take(counted["term"].combine_chunks())
            columns = [part[c].dictionary_encode().dictionary.take(counted[c].combine_chunks()) for c in ("lang", "source")]
            out = pa.table([*columns, text, counted["n_sum"], counted["count_all"]], names=["lang", "source", "term", "n", "docs"])
            # A text that starts or ends with a separator has an empty word there.
            yield from out.filter(pc.not_equal(out["term"], "")).combine_chunks().to_batches()


def billionths(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """floor(10^9 x count / total) for count <= total, by long division that stays within 64 bits."""
    share, rest = np.zeros(np.broadcast_shapes(np.shape(count), np.shape(total)), np.int64), count
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return share


def divergences(most_terms: int):
    """Part of a shard's words in the divergence of each pair of sources, and its most telling words of each source."""
    def diverge(key: tuple[pa.Scalar, ...], words: pa.Table, sources: pa.Table) -> pa.Table:
        names, kept = sources["source"].combine_chunks(), sources["kept"][0].as_py()
        size, lists = sources["size"].to_numpy(), words["held"].combine_chunks()
        held, counts = lists.flatten(), np.zeros((len(words), len(names)), np.int64)
        counts[pc.list_parent_indices(lists).to_numpy(), pc.index_in(held.field("source"), names).to_numpy(zero_copy_only=False)] = held.field("n").to_numpy()
        share = 1 + billionths(counts + 1, size + kept) if len(words) else counts
        overall = 1 + billionths(counts.sum(1) + 1, int(size.sum()) + kept) if len(words) else counts.sum(1)
        out = []
        for k, name in enumerate(names):
            apart = ((share[:, k: k + 1] - share) ** 2 // share).sum(0)
            others = np.flatnonzero(np.arange(len(names)) != k)
            out.append((name, "pair", names.take(pa.array(others)), apart[others]))
            more = np.flatnonzero((counts[:, k] > 0) & (share[:, k] > overall))
            telling = pa.table({"item": words["term"].take(pa.array(more)), "value": (share[more, k] - overall[more]) ** 2 // overall[more]})
            telling = telling.take(pc.sort_indices(telling, [("value", "descending"), ("item", "ascending")])[:most_terms])
            out.append((name, "term", telling["item"].combine_chunks(), telling["value"].to_numpy()))
        tables = [pa.table([pa.repeat(key[0], len(item)), pa.repeat(name, len(item)), pa.repeat(part, len(item)), item, pa.array(value, pa.int64())],
                           names=["lang", "source", "part", "item", "value"]) for name, part, item, value in out]
        return pa.concat_tables(tables)

    return diverge


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Divergence of each source's words from every other source of its language, and the words that set it apart.

    Words are runs of letters, without regard to the case of A-Z; those in fewer than `least_docs` documents of
    a language are left out there. A word's share in a source or language is smoothed and in billionths; shares p
    and q differ by (p - q)^2 / q. Returns (lang, source, part, item, value, rank): part `pair` has the difference
    from each other source, summed over all words; part `term` has the `most_terms` words that are more frequent in the
    source than in the language and differ most. Whole texts count. Null lang, source and text count as empty;
    repeated rows are documents of their own; sources without words take part. An empty table gives no rows.
    """
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    docs = docs.select(*text)
    counts = docs.mapInArrow(count_terms, COUNTED).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    words = materialize(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"))
                        .where(F.col("docs") >= least_docs).drop("docs"))

    sizes = words.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    sources = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0, "size")
    langs = (sources.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
             .join(words.groupBy("lang").agg(F.count(F.lit(1)).alias("kept")), "lang", "left").fillna(0, "kept")
             .select("lang", "kept", F.expr(f"kept * sources div {SHARD_CELLS} + 1").alias("shards")))
    shard = F.pmod(F.xxhash64("term"), F.col("shards")).alias("shard")
    dealt = words.join(langs, "lang").select("lang", shard, "term", "held")
    repeated = sources.join(langs, "lang").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"), "source", "size", "kept")
    parts = dealt.groupBy("lang", "shard").cogroup(repeated.groupBy("lang", "shard")).applyInArrow(divergences(most_terms), FOUND)

    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    summed = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return summed.withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= most_terms))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Source divergence audit of all documents."""
    return source_divergence(read_table(spark, root, "documents"))


#: The same result in DuckDB SQL.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT row) >= 3),
groups AS (SELECT DISTINCT lang, source FROM docs),
vocabulary AS (SELECT lang, count(*) AS v, sum(n) AS size FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sizes AS (SELECT lang, source, sum(n) AS size FROM counts GROUP BY ALL),
shares AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
           1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 1)) // (coalesce(s.size, 0) + v.v) AS p,
           1 + (1000000000::HUGEINT * (k.n + 1)) // (v.size + v.v) AS q
    FROM groups g JOIN kept k USING (lang) JOIN vocabulary v USING (lang)
    LEFT JOIN sizes s ON s.lang = g.lang AND s.source = g.source
    LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 200
"""
