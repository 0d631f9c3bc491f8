"""Audit of how the sources of each language differ in their use of words.

A group is a language and a source. Every kept term has a smoothed share of each
group's words, in whole billionths, and groups are compared by the summed
differences of these shares. A share depends on the term's count alone, so it is
enough to know how many terms have count x in one group and count y in another.
Such joint tables come from matrix products: each (group, count) is a column that
marks the terms with that count, and the columns' products count the terms that two
of them mark. Terms are cut into tiles whose products stay small and exact, and each
tile's joint tables are priced where they arise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm import textarrays as ta
from marketframe.llm.staging import staged
from marketframe.llm.terms import LETTERS, terms

BILLION = 1_000_000_000
SOURCES, TERMS, TILE = 16, 1024, 32


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: how often and in how many documents each group has each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                doc, found = terms(part.column("text"), LETTERS)
                coded = found.dictionary_encode()
                most = max(1, len(coded.dictionary))
                langs, sources = part.column("lang").dictionary_encode(), part.column("source").dictionary_encode()
                group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
                in_doc, times = np.unique(doc * most + coded.indices.to_numpy(), return_counts=True)
                cells, which = np.unique(group[in_doc // most] * most + in_doc % most, return_inverse=True)
                place = cells // most
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(place // max(1, len(sources.dictionary)))), sources.dictionary.take(pa.array(place % max(1, len(sources.dictionary)))), coded.dictionary.take(pa.array(cells % most)),
                     pa.array(np.bincount(which, times, len(cells)).astype(np.int64)), pa.array(np.bincount(which, minlength=len(cells)).astype(np.int64))],
                    ["lang", "source", "term", "n", "docs"])

    found = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str | Column, total: str, kept: str) -> Column:
    """Smoothed share of a term with count ``n`` among ``total`` words, in billionths; exact for any size."""
    wide = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    whole = wide(total) + 5 * wide(kept)
    part = F.call_function("div", (wide(n) + 5) * F.lit(BILLION).cast("decimal(10,0)"), F.when(whole > 0, whole))
    return (1 + part).cast("long")


def _priced_tables(table: pa.Table) -> pa.Table:
    """Summed differences between the sources of two blocks over some of a language's terms.

    Rows with a null term name the sources, price the count 0 and say in ``n`` how many
    terms there are, those that none of these sources has included.
    """
    column = lambda name: table.column(name).to_numpy()
    named = table.column("term").is_null().to_numpy()
    at, n, price = column("at"), column("n"), column("price")
    sources, first = np.unique(at[named], return_index=True)
    place = np.searchsorted(sources, at[~named])
    term = table.column("term").filter(pa.array(~named)).combine_chunks().dictionary_encode()
    row = term.indices.to_numpy()
    absent = price[named][first]
    counts = np.zeros((len(term.dictionary), len(sources)), np.int64)
    prices = np.repeat(absent[None, :], len(counts), axis=0)
    counts[row, place], prices[row, place] = n[~named], price[~named]
    left, right = (sources // SOURCES == column(side)[0] for side in ("i", "j"))
    total = (n[named][0] - len(counts)) * np.abs(absent[left][:, None] - absent[right][None, :])

    def marked(tile: slice, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which term has which count in which source, the price of each such column, and where each source's columns begin."""
        own = counts[tile, side]
        order = np.argsort(own, axis=0, kind="stable")
        ranked = np.take_along_axis(own, order, axis=0)
        new = np.concatenate((np.ones((1, own.shape[1]), bool), ranked[1:] != ranked[:-1]))
        sizes = new.sum(axis=0)
        starts = np.cumsum(sizes) - sizes
        level = np.empty_like(own)
        np.put_along_axis(level, order, np.cumsum(new, axis=0) - 1 + starts, axis=0)
        marks = np.zeros((len(own), int(sizes.sum())), np.float32)
        marks[np.arange(len(own))[:, None], level] = 1
        value = np.zeros(marks.shape[1], np.int64)
        value[level] = prices[tile, side]
        return marks, value, starts

    for begin in range(0, len(counts), TILE):
        a, price_a, start_a = marked(slice(begin, begin + TILE), left)
        b, price_b, start_b = marked(slice(begin, begin + TILE), right)
        joint = (a.T @ b).astype(np.int64)
        priced = joint * np.abs(price_a[:, None] - price_b[None, :])
        total += np.add.reduceat(np.add.reduceat(priced, start_a, axis=0), start_b, axis=1)
    one, other = np.repeat(sources[left], right.sum()), np.tile(sources[right], left.sum())
    wanted = one < other
    lang = pa.repeat(table.column("lang")[0], int(wanted.sum()))
    return pa.table({"lang": lang, "a": one[wanted], "b": other[wanted], "value": total.ravel()[wanted]})


def divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far apart sources are, and the words that mark each.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty. Terms are
    runs of letters and characters outside ASCII, with A to Z lower-cased, and a
    language keeps those in at least ``least_docs`` of its documents. Part ``pair``
    compares a source with every other of its language by the summed differences of
    all shares (0 if no term is kept). Part ``term`` has up to ``most_terms`` terms
    that a source uses more than its language does. Ties go by the item's bytes.
    Repeated rows count as documents each; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = staged(term_counts(docs), "term-counts")
    in_lang = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least_docs)
    in_lang = staged(in_lang.drop("docs"), "terms-by-language")
    cells = staged(counts.drop("docs").join(in_lang, ["lang", "term"]), "kept-terms")

    kept = in_lang.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0)
    by_name = Window.partitionBy("lang")
    groups = staged(groups.withColumn("at", (F.row_number().over(by_name.orderBy("source")) - 1).cast("long")).withColumn("sources", F.count("*").over(by_name)), "groups")

    priced = cells.join(groups, ["lang", "source"]).withColumn("price", share("n", "total", "kept"))
    tile = F.pmod(F.xxhash64("term"), F.floor((F.col("kept") - 1) / TERMS) + 1)
    blocks = F.floor((F.col("sources") - 1) / SOURCES) + 1
    columns = ["lang", "at", "term", "n", "price", "tile", "blocks"]
    marks = priced.withColumns({"tile": tile, "blocks": blocks}).select(columns)
    sizes = in_lang.join(kept, "lang").groupBy("lang", tile.alias("tile")).agg(F.count("*").alias("n"))
    names = (groups.join(sizes, "lang", "left").fillna(0, ["tile", "n"])
             .withColumns({"term": F.lit(None).cast("string"), "blocks": blocks, "price": F.coalesce(share(F.lit(0), "total", "kept"), F.lit(0).cast("long"))}).select(columns))
    own = F.floor(F.col("at") / SOURCES)
    dealt = (marks.union(names).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("lang", "at", "term", "n", "price", "tile", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j")))
    apart = dealt.groupBy("lang", "tile", "i", "j").applyInArrow(_priced_tables, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    apart = apart.union(apart.select("lang", "b", "a", "value"))
    name = groups.select("lang", "at", "source")
    pairs = (apart.join(name.withColumnRenamed("at", "a"), ["lang", "a"]).join(name.select("lang", F.col("at").alias("b"), F.col("source").alias("item")), ["lang", "b"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    more = F.col("price") - share("lang_n", "lang_total", "kept")
    marking = priced.withColumn("value", more).where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(best)) for part in (pairs, marking)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= most_terms))
