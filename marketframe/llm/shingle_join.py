"""Similarity join of documents on word shingles that skips work through relations between sets.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact, and saves work at three levels:

* Equal sets form one class; only one member of a class is compared.
* A set is listed in an inverted index under the few shingles it cannot match
  without (its prefix, rare shingles first). Lists are cut into blocks by set
  size, and a probe reads only blocks whose sizes and positions can reach the
  threshold.
* A set highly similar to an earlier one takes over that one's links: within a
  list, sets already attached to the same leader are not compared again, only
  what the leader's answers leave open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm import textarrays as ta
from marketframe.llm.components import connected_components
from marketframe.llm.staging import narrow, passing, perhaps_in, staged, unused

BUCKET_BITS = 20
TEXT_BYTES = 1 << 20  # text that a Python worker cuts into shingles at once, each byte of which takes some 20 more
MOST_FREQUENT = 1 << 16
SKETCH = [f"x{i}" for i in range(8)]
LISTED = 2  # parts of the sketch that index lists carry; the others only meet the pairs that these leave
_SHIFT = np.uint64(64 - BUCKET_BITS)


def frequent_buckets(docs: DataFrame, words: int) -> np.ndarray:
    """Hash buckets holding far more shingles than others, at most ``MOST_FREQUENT`` of them.

    They only decide which shingles count as common when lists are built, so a
    bounded sketch is enough for an exact join.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for part in ta.slices(batch, "text", TEXT_BYTES):
                h, _ = ta.windows(ta.words(*ta.buffers(part.column("text")), lower=True), words)
                total += np.bincount((h >> _SHIFT).astype(np.int64), minlength=len(total))
        found = np.flatnonzero(total > 16 + 4 * total.mean())
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": total[found]})

    counted = narrow(docs, "text").mapInArrow(count, "bucket long, n long")
    top = counted.groupBy("bucket").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "bucket").limit(MOST_FREQUENT)
    return np.sort(np.array([r.bucket for r in top.collect()], np.int64))


def _ordered_sets(part: pa.RecordBatch, words: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and all sets in order: per text, rare shingles first."""
    texts = part.column("text")
    doc, h = ta.shingles(ta.words(*ta.buffers(texts), lower=True), words)
    sizes = np.bincount(doc, minlength=len(texts))
    common = np.zeros(1 << BUCKET_BITS, bool)
    common[frequent] = True
    h = (h >> np.uint64(1)) | (common[(h >> _SHIFT).astype(np.int64)].astype(np.uint64) << np.uint64(63))
    ends = np.cumsum(sizes)
    for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
        h[a:b].sort()
    return sizes, h


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), values.view(np.int64))


def signatures(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document: size of its set, a 128-bit digest of it, its prefix and a 512-bit parity sketch.

    Each shingle flips one bit of the sketch, so two sets differ in at least as
    many shingles as their sketches differ in bits.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text", TEXT_BYTES):
                sizes, h = _ordered_sets(part, words, frequent)
                n = len(sizes)
                ends = np.cumsum(sizes)
                starts = ends - sizes
                doc = np.repeat(np.arange(n), sizes)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(x))) for x in (ta.mix(h), ta.mix(h ^ np.uint64(0x5851F42D4C957F2D)))]
                bits = np.bincount(doc * 512 + (ta.mix(h + np.uint64(77)) >> np.uint64(55)).astype(np.int64), minlength=n * 512) & 1
                sketch = np.packbits(bits.astype(np.uint8).reshape(n, 512), axis=1).view(np.int64)
                lead = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                prefix = h[np.arange(len(h)) - np.repeat(starts, sizes) < np.repeat(lead, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(sizes.astype(np.int64)), *[pa.array((s[ends] - s[starts]).view(np.int64)) for s in sums], _lists(lead, prefix), *[pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(8)]],
                    ["doc_id", "n", "g1", "g2", "prefix", *SKETCH])

    return narrow(docs, "doc_id", "text").mapInArrow(sign, "doc_id long, n long, g1 long, g2 long, prefix array<long>, " + ", ".join(f"{x} long" for x in SKETCH))


def shingle_sets(docs: DataFrame, words: int, sketched: bool) -> DataFrame:
    """``doc_id, n, items``: the size of every document's set and all its hashes, or a parity sketch of them in 16,384 bits."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (p.slice(at, 1024) for p in ta.slices(batch, "text", 1 << 20) for at in range(0, p.num_rows, 1024)):
                doc, h = ta.shingles(ta.words(*ta.buffers(part.column("text")), lower=True), words)
                rows = part.num_rows
                sizes = np.bincount(doc, minlength=rows)
                if sketched:
                    bits = np.bincount(doc * 16384 + (ta.mix(h) >> np.uint64(50)).astype(np.int64), minlength=rows * 16384) & 1
                    items = _lists(np.full(rows, 256), np.packbits(bits.astype(np.uint8)).view(np.uint64))
                else:
                    items = _lists(sizes, h)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(sizes.astype(np.int64)), items], ["doc_id", "n", "items"])

    return narrow(docs, "doc_id", "text").mapInArrow(sets, "doc_id long, n long, items array<long>")


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets reach the threshold exactly.

    Sketches rule out most other pairs first, so that whole sets, which can be
    long, are built and moved only for documents of the pairs that are left.
    """
    sketches_differ = "aggregate(zip_with(x, y, (p, q) -> bit_count(p ^ q)), 0, (s, n) -> s + n)"
    for sketched, differ in ((True, sketches_differ), (False, "n + m - 2 * size(array_intersect(x, y))")):
        with passing() as stage:
            needed = stage(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "needed")
            side = stage(shingle_sets(perhaps_in(docs, "doc_id", needed), words, sketched), "sets")
            both = pairs.join(side.toDF("a", "n", "x"), "a").join(side.toDF("b", "m", "y"), "b")
            pairs = staged(both.where(f"(100 + {percent}) * ({differ}) <= (100 - {percent}) * (n + m)").select("a", "b").distinct(), "pairs")
    return pairs


def _may_link(percent: int, sketch: list[str]) -> str:
    """SQL test that two listed sets can still reach the threshold: by size, position in the list, and parts of the sketch."""
    bits = " + ".join(f"bit_count(l.{x} ^ r.{x})" for x in sketch)
    return (f"100 * least(l.n, r.n) >= {percent} * greatest(l.n, r.n)"
            f" and (100 + {percent}) * least(l.n - l.pos, r.n - r.pos) >= {percent} * (l.n + r.n)"
            f" and (100 + {percent}) * ({bits}) <= (100 - {percent}) * (l.n + r.n)")


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Words are runs of bytes other than ASCII white space, with A to Z lower-cased.
    Documents link when ``100 * |intersection| >= percent * |union|`` of their
    sets of distinct ``words``-word shingles; a text with fewer words is one
    shingle. ``component_id`` is the smallest ``doc_id`` reachable by links.
    Null and blank texts have an empty set and link with nothing. Repeated rows
    with one ``doc_id`` come back as often as they came. Other columns are ignored.
    """
    docs = narrow(docs, "doc_id", "text")
    signed = staged(signatures(docs, words, percent, frequent_buckets(docs, words)), "signatures")
    classes = signed.where("n > 0").groupBy("n", "g1", "g2").agg(F.min("doc_id").alias("class_id"))
    leaders = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    with passing() as stage:
        listed = stage(leaders.select("doc_id", F.posexplode("prefix").alias("pos", "token")), "listed")
        shared = listed.join(listed.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "token", "left_semi")
        facts = stage(leaders.select("doc_id", "n", *SKETCH).distinct(), "facts")
        step = math.log(100 / percent) + 1e-9 if percent < 100 else 1.0
        lists = stage(shared.join(facts.select("doc_id", F.floor(F.log("n") / step).alias("block")), "doc_id"), "lists")

        test = _may_link(percent, SKETCH)
        heads = lists.groupBy("token", "block").agg(F.min("doc_id").alias("b"))
        offered = lists.join(heads, ["token", "block"]).where("b < doc_id").select(F.col("doc_id").alias("a"), "b").distinct()
        side = facts.withColumn("pos", F.lit(0))
        attached = (offered.join(side.alias("l"), F.col("a") == F.col("l.doc_id")).join(side.alias("r"), F.col("b") == F.col("r.doc_id"))
                    .where(test).groupBy("a").agg(F.min("b").alias("b")))
        first = _linked(stage(attached, "attached"), docs, words, percent)

        rooted = lists.join(first.selectExpr("a doc_id", "b root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
        main = (rooted.groupBy("token", "root").agg(F.count("*").alias("sets")).groupBy("token")
                .agg(F.max_by("root", "sets").alias("main"), F.count("*").alias("roots")).where("roots > 1").select("token", "main"))
        open_lists = stage(rooted.join(main, "token").join(facts.drop(*SKETCH[LISTED:]), "doc_id"), "open-lists")
        # Sizes that can match are at most one block apart: they share a pair of blocks, or lie in the neighbouring pair on the nearer side.
        probes = open_lists.where("root <> main").withColumn("twin", F.explode(F.expr("array(block div 2, block div 2 + 2 * (block % 2) - 1)")))
        left_open = (probes.alias("l").join(open_lists.withColumn("twin", F.expr("block div 2")).alias("r"), ["token", "twin"])
                     .where("l.root <> r.root and (r.root = r.main or l.doc_id < r.doc_id) and " + _may_link(percent, SKETCH[:LISTED]))
                     .select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")).distinct())
        left_open = stage(left_open, "open")
        closer = (left_open.join(side.alias("l"), F.col("a") == F.col("l.doc_id")).join(side.alias("r"), F.col("b") == F.col("r.doc_id"))
                  .where(test).select("a", "b"))
        rest = _linked(stage(closer, "closer"), docs, words, percent)
        edges = staged(first.union(rest), "edges")

    joined = connected_components(edges)
    named = signed.select("doc_id", "n", "g1", "g2").join(classes, ["n", "g1", "g2"], "left")
    return (named.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class_id", "doc_id").alias("component_id")))


def one_per_class(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that name their component: one of each group of near-duplicates, all others as they are.

    Null and blank texts stay. Of rows with one ``doc_id`` and the same text, one
    stays; rows that share a ``doc_id`` but differ in text stay or go together.
    """
    classes = near_duplicate_classes(docs, words, percent)
    kept = staged(classes.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")), "kept")
    digest = unused(docs, "digest")
    once = docs.join(kept.where("rows = 1"), "doc_id", "left_semi").select(docs.columns)
    more = docs.join(kept.where("rows > 1"), "doc_id", "left_semi").withColumn(digest, F.xxhash64("text")).dropDuplicates(["doc_id", digest])
    return once.union(more.select(docs.columns))
