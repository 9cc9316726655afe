"""Language of web pages by Bayesian fusion of text, declared markup language, address suffix and host.

Character trigrams learned from documents of known language give the text's likelihoods. Grouped
aggregation of these tells how pages of each language declare themselves, and which languages a host
serves; a host's shares are smoothed by those of its domain, these by its suffix's and these by all pages'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.session import materialize
from leadlens.sources.tables import read_table

#: Trigrams are hashed to so many cells.
CELLS = 1 << 15
#: Trigrams of one text are not independent: so many of them count as one piece of evidence.
CORRELATED = 8
#: Pages a parent's shares count for when a host, domain or suffix is smoothed by them.
PARENT_PAGES = 5.0


def trigram_cells(text: str | None) -> np.ndarray:
    """Cells of all trigrams of letters, with a gap between words."""
    codes = np.frombuffer(" ".join(["", *(text or "").lower().split(), ""]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    grams = codes[:-2] * np.uint64(0x9E3779B1) ^ codes[1:-1] * np.uint64(0x85EBCA77) ^ codes[2:] * np.uint64(0xC2B2AE3D)
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64)


def learn_trigrams(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Log-likelihood of each trigram cell by language, from all documents of known language."""
    langs = [r.lang for r in docs.where("lang is not null").groupBy("lang").count().orderBy("lang").collect()]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(langs), CELLS), np.int64)
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                total[langs.index(lang)] += np.bincount(trigram_cells(text), minlength=CELLS)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"cell": at, "n": total.ravel()[at]})

    found = np.full(len(langs) * CELLS, 0.5)
    counted = docs.where("lang is not null").select("text", "lang").mapInPandas(count, "cell long, n long")
    for cell, n in counted.groupBy("cell").agg(F.sum("n")).collect():  # languages x CELLS at most
        found[cell] += n
    found = found.reshape(len(langs), CELLS)
    return langs, np.log(found / found.sum(1, keepdims=True))


def page_text(html: Column) -> Column:
    """Visible text of a page: without scripts, styles, comments and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(bare, r"<[^>]*>", " ")


def smoothed_shares(pages: DataFrame, levels: list[list[str]], weight: str) -> DataFrame:
    """Language shares by the last level's keys, each level smoothed by the one before it."""
    shares = None
    for keys in levels:
        sums = pages.groupBy(*keys, "lang").agg(F.sum(weight).alias("n"))
        sums = sums.join(pages.groupBy(*keys).agg(F.sum(weight).alias("all")), keys)
        if shares is None:
            shares = sums.select(*keys, "lang", (F.col("n") / F.col("all")).alias("share"))
        else:
            above = [c for c in shares.columns if c != "share"]
            shares = (sums.join(shares.withColumnRenamed("share", "parent"), above)
                      .select(*keys, "lang", ((F.col("n") + PARENT_PAGES * F.col("parent")) / (F.col("all") + PARENT_PAGES)).alias("share")))
    return shares


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Most probable language of each page (page_id, url, html), with every piece of evidence.

    Returns page_id, lang, probability, text_lang (by the text alone), declared (language of the markup,
    null if none) and host. Null or empty pages and addresses leave the decision to the other evidence.
    Ties go to the first language by name. Repeated rows are judged alike. Without documents of known language the result is
    empty.
    """
    langs, likelihood = learn_trigrams(docs)
    model = pages.sparkSession.sparkContext.broadcast(likelihood)

    def score(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            cells = trigram_cells(text)
            logs = model.value[:, cells].sum(1) / CORRELATED
            odds = np.exp(logs - logs.max(initial=-np.inf))
            out.append((odds / odds.sum()).tolist())
        return pd.Series(out)

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})", 1))
    rows = (pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(declared, F.lit("")).alias("declared"),
                         F.pandas_udf(score, "array<double>")(page_text(F.col("html"))).alias("text_shares"))
            .withColumn("domain", F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0)).withColumn("suffix", F.regexp_extract("host", r"[^.]*$", 0)))
    rows = materialize(rows)
    names = F.array(*(F.lit(x) for x in langs)) if langs else F.array().cast("array<string>")
    each = rows.select(F.lit(0).alias("world"), "host", "domain", "suffix", "declared", F.explode(F.arrays_zip(names.alias("lang"), F.col("text_shares").alias("w"))).alias("e")).select("*", "e.*").drop("e")
    host_keys = ["world", "suffix", "domain", "host"]
    by_host = each.groupBy(*host_keys, "declared", "lang").agg(F.sum("w").alias("w"))  # a hot host is one row a language from here on
    priors = smoothed_shares(by_host, [host_keys[:k] for k in (1, 2, 3, 4)], "w")
    priors = priors.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("lang", "share"))).alias("prior"))
    # How likely a page of a language declares what this one does.
    said = by_host.groupBy("declared", "lang").agg(F.sum("w").alias("w"))
    said = (said.join(said.groupBy("lang").agg(F.sum("w").alias("all")), "lang")
            .groupBy("declared").agg(F.map_from_entries(F.collect_list(F.struct("lang", (F.col("w") + 0.5) / (F.col("all") + 1)))).alias("saying")))
    joined = rows.join(priors, "host").join(said, "declared")
    weights = F.transform(F.arrays_zip(names.alias("lang"), F.col("text_shares").alias("w")), lambda e: F.struct(
        (e["w"] * F.element_at("prior", e["lang"]) * F.element_at("saying", e["lang"])).alias("w"), e["lang"].alias("lang")))
    best = F.reduce("weights", F.struct(F.lit(-1.0).alias("w"), F.lit("").alias("lang")), lambda a, e: F.when(e["w"] > a["w"], e).otherwise(a))
    total = F.aggregate("weights", F.lit(0.0), lambda a, e: a + e["w"])
    return (joined.withColumn("weights", weights).withColumn("best", best)
            .select("page_id", F.col("best.lang").alias("lang"), F.try_divide("best.w", total).alias("probability"),
                    F.get(names, F.array_position("text_shares", F.array_max("text_shares")).cast("int") - 1).alias("text_lang"),
                    F.nullif("declared", F.lit("")).alias("declared"), "host"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, with a text model learned from all documents."""
    return identify_languages(read_table(spark, root, "pages"), read_table(spark, root, "documents").select("text", "lang"))
