"""Approximate nearest neighbours by inner product over a neighbour graph.

Every vector is linked to those with which its inner product is largest. NN-descent
finds these links: a neighbour of a neighbour is likely a neighbour, so every round
joins the links that meet in a vector and keeps the best for each. Queries walk the
graph greedily from their own links, as far as it takes for some of them to reach their
truly nearest. Vectors are compared by codes, a direction in 16-bit steps and a length,
which are looked up where they are needed, so that links stay narrow; answers are scored
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType
from pyspark.sql.window import Window

from marketframe.llm.staging import staged

BLOCK, LONGEST = 512, 512
#: A link from ``u`` to ``v``, and their inner product over the length of ``u``.
LINKS = "u long, v long, score float"


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long binary values as the rows of a matrix."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, kind).reshape(len(column), -1) if len(column) else np.zeros((0, 8), kind)


def _decoded(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and lengths of codes given as rows of bytes."""
    step, length = np.ascontiguousarray(codes[:, -8:]).view(np.float32).T
    return np.ascontiguousarray(codes[:, :-8]).view(np.int16) * step[:, None], length


def _best(df: DataFrame, group: str, order: list[Column], most: int, place: str = "_place") -> DataFrame:
    ranked = df.withColumn(place, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col(place) <= most)
    return ranked.drop("_place")


def _links(u: np.ndarray, v: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64()), pa.array(score.astype(np.float32))], ["u", "v", "score"])


def prepare(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors as ``node, vec, code``, and ``vec_id, node`` for all usable rows.

    Null, empty and zero vectors and those with a null or non-finite component are
    left out. Vectors shorter than the longest are filled up with zeros. Equal vectors
    share the node named by the smallest id.
    """
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("e"))
              .where("size(e) > 0 and forall(e, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(e, x -> x <> 0)"))
    longest = usable.agg(F.max(F.size("e"))).first()[0] or 0
    usable = usable.withColumn("e", F.concat("e", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("e"))))
    keys = usable.select("vec_id", "e", F.xxhash64("e").alias("h1"), F.xxhash64(F.lit(1), "e").alias("h2"))
    named = keys.groupBy("h1", "h2").agg(F.min("vec_id").alias("node"))
    members = staged(keys.select("vec_id", "h1", "h2").join(named, ["h1", "h2"]).select("vec_id", "node"), "members")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("e").flatten().to_numpy().reshape(batch.num_rows, -1)
                most = np.abs(x).max(axis=1, keepdims=True)
                norm = np.linalg.norm(x / most, axis=1, keepdims=True)
                direction = np.round(x / most * 32767).astype(np.int16).view(np.uint8)
                sizes = np.concatenate((1 / norm / 32767, np.clip(most * norm, 1e-30, 1e30)), axis=1)
                code = np.concatenate((direction, sizes.astype(np.float32).view(np.uint8)), axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([r.tobytes() for r in x]), pa.array([r.tobytes() for r in code])], ["node", "vec", "code"])

    nodes = usable.join(members.select("node").distinct().withColumnRenamed("node", "vec_id"), "vec_id", "left_semi").dropDuplicates(["vec_id"]).selectExpr("vec_id node", "e")
    return staged(nodes.mapInArrow(encode, "node long, vec binary, code binary"), "nodes"), members


def _nearest_of(ids: np.ndarray, codes: pa.Array, others: np.ndarray, other_codes: pa.Array, degree: int) -> pa.RecordBatch:
    """Links from each vector to its best among the others."""
    x, y = _decoded(_rows(codes, np.uint8))[0], _decoded(_rows(other_codes, np.uint8))
    scores = x @ y[0].T * y[1]
    scores[ids[:, None] == others[None, :]] = -np.inf
    k = min(degree, len(others))
    top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    best = np.take_along_axis(scores, top, axis=1).ravel()
    found = np.flatnonzero(best > -np.inf)
    u, v = np.repeat(np.arange(len(ids)), k)[found], top.ravel()[found]
    return _links(ids[u], others[v], best[found])


def _side(seed: int):
    """On which sides of 20 random planes a coded vector lies."""
    @F.arrow_udf("long")
    def side(codes: pa.Array) -> pa.Array:
        x = _decoded(_rows(codes, np.uint8))[0]
        planes = np.random.default_rng(seed).standard_normal((x.shape[1], 20))
        return pa.array(((x @ planes > 0) @ (1 << np.arange(20))).astype(np.int64))

    return side


def first_links(nodes: DataFrame, degree: int, seeds: int = 4) -> DataFrame:
    """Links to start from: the best of some long vectors, and of vectors on the same sides of random planes.

    At most ``LONGEST`` vectors of the greatest length are compared with all, since they
    are everyone's likeliest neighbours; a table of no more vectors is thereby compared
    in full. Otherwise vectors are compared in blocks of a fixed size.
    """
    @F.arrow_udf(FloatType())
    def length(codes: pa.Array) -> pa.Array:
        return pa.array(_decoded(_rows(codes, np.uint8))[1])

    longest = nodes.select("node", "code").orderBy(F.desc(length("code")), "node").limit(LONGEST).collect()
    long_ids, long_codes = np.array([r.node for r in longest], np.int64), [bytes(r.code) for r in longest]

    def to_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * BLOCK):
                part = batch.slice(at, 4 * BLOCK)
                yield _nearest_of(part.column("node").to_numpy(), part.column("code"), long_ids, pa.array(long_codes, pa.binary()), degree)

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(max(0, min(at, batch.num_rows - BLOCK)), BLOCK)
                ids, codes = part.column("node").to_numpy(), part.column("code")
                yield _nearest_of(ids, codes, ids, codes, degree)

    plain = nodes.select("node", "code")
    links = plain.mapInArrow(to_longest, LINKS)
    partitions = nodes.count() // (8 * BLOCK) + 1
    for seed in range(seeds):
        dealt = plain.withColumn("side", _side(seed)("code")).repartitionByRange(partitions, "side", "node").sortWithinPartitions("side", "node")
        links = links.union(dealt.select("node", "code").mapInArrow(in_blocks, LINKS))
    return links


def _join_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """New links between vectors that meet in a third one, where they beat the weakest link that a vector has."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            lists = batch.slice(at, 256).column("members")
            sizes = lists.value_lengths().to_numpy()
            flat = lists.flatten()
            ids, weakest, codes = flat.field("id").to_numpy(), flat.field("weakest").to_numpy(), flat.field("code")
            direction, length = _decoded(_rows(codes, np.uint8))
            ends = np.cumsum(sizes)
            row, column, most = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(ids)) - np.repeat(ends - sizes, sizes), int(sizes.max())
            x = np.zeros((len(sizes), most, direction.shape[1]), np.float32)
            x[row, column] = direction
            who = np.full((len(sizes), most), -1, np.int64)
            who[row, column] = np.arange(len(ids))
            scores = x @ x.transpose(0, 2, 1) * np.where(who < 0, 0, length[who])[:, None, :]
            scores[(who < 0)[:, None, :] | (ids[who][:, :, None] == ids[who][:, None, :])] = -np.inf
            scores[scores <= np.where(who < 0, np.inf, weakest[who])[:, :, None]] = -np.inf
            k = min(8, most)
            top = np.argpartition(-scores, k - 1, axis=2)[:, :, :k]
            best = np.take_along_axis(scores, top, axis=2).ravel()
            found = np.flatnonzero(best > -np.inf)
            u = np.repeat(who.ravel(), k)[found]
            v = np.take_along_axis(np.repeat(who[:, None, :], most, axis=1), top, axis=2).ravel()[found]
            yield _links(ids[u], ids[v], best[found])


def _kept(links: DataFrame, degree: int) -> DataFrame:
    """Each vector's best links, with their ``place`` and the vector's ``weakest`` score if its list is full."""
    once = links.repartition("u").groupBy("u", "v").agg(F.max("score").alias("score"))
    best = _best(once, "u", [F.desc("score"), F.col("v")], degree, "place")
    own = Window.partitionBy("u")
    full = F.count("*").over(own) >= degree
    return staged(best.withColumn("weakest", F.when(full, F.min("score").over(own)).otherwise(F.lit(float("-inf"))).cast("float")), "graph")


def neighbour_graph(nodes: DataFrame, degree: int = 30, rounds: int = 5, met: int = 100) -> DataFrame:
    """Links from every vector to about its ``degree`` best, by NN-descent from :func:`first_links`.

    In each round, up to ``met`` links of a vector, its own before those that lead to it,
    bring their other ends together. Rounds end early once the links' scores gain less
    than a hundredth.
    """
    total = lambda links: links.agg(F.sum("score")).first()[0] or 0.0
    graph = _kept(first_links(nodes, degree), degree)
    now = total(graph)
    none = F.lit(float("inf")).cast("float")
    for _ in range(rounds):
        away = graph.select(F.col("u").alias("center"), F.col("v").alias("id"), none.alias("weakest"), F.lit(-2e30).alias("order"))
        towards = graph.select("v", "u", "weakest", -F.col("score").cast("double"))
        itself = graph.where("place = 1").select("u", "u", "weakest", F.lit(-3e30))
        around = _best(away.union(towards).union(itself), "center", [F.col("order"), F.col("id")], met)
        groups = around.join(nodes.selectExpr("node id", "code"), "id").groupBy("center").agg(F.collect_list(F.struct("id", "code", "weakest")).alias("members")).select("members")
        graph = _kept(graph.select("u", "v", "score").union(groups.mapInArrow(_join_members, LINKS)), degree)
        before, now = now, total(graph)
        if now - before <= 0.01 * abs(now):
            break
    return graph


@F.arrow_udf(DoubleType())
def inner_product(a: pa.Array, b: pa.Array) -> pa.Array:
    """Inner product of vectors held as binary doubles."""
    return pa.array(np.einsum("ij,ij->i", _rows(a, np.float64), _rows(b, np.float64)))


@F.arrow_udf(FloatType())
def coded_product(a: pa.Array, b: pa.Array) -> pa.Array:
    """Inner product of the direction of ``a`` with ``b``, both given as codes."""
    x, (y, length) = _decoded(_rows(a, np.uint8))[0], _decoded(_rows(b, np.uint8))
    return pa.array(np.einsum("ij,ij->i", x, y) * length)


def true_neighbours(nodes: DataFrame, starts: DataFrame, k: int = 20, sample: int = 100) -> DataFrame:
    """``q, v``: the ``k`` nearest of up to ``sample`` nodes in ``starts`` (column ``q``), by comparison with all."""
    some = starts.orderBy(F.xxhash64("q"), "q").limit(sample).join(nodes, F.col("q") == F.col("node")).select("q", "vec").collect()
    ids, x = np.array([r.q for r in some], np.int64), np.frombuffer(b"".join(bytes(r.vec) for r in some)).reshape(len(some), -1) if some else None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(ids) and batch.num_rows:
                others = batch.column("node").to_numpy()
                scores = x @ _rows(batch.column("vec"), np.float64).T
                scores[ids[:, None] == others[None, :]] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, top.shape[1])), pa.array(others[top].ravel()), pa.array(np.take_along_axis(scores, top, axis=1).ravel())], ["q", "v", "score"])

    found = nodes.select("node", "vec").mapInArrow(compare, "q long, v long, score double").where("v <> q")
    return staged(_best(found, "q", [F.desc("score"), F.col("v")], k).select("q", "v"), "true-neighbours")


def walk(nodes: DataFrame, graph: DataFrame, starts: DataFrame, known: DataFrame, beam: int = 60, rounds: int = 5, more: int = 4, recall: float = 0.98) -> DataFrame:
    """``q, v``: the best vectors found for each node in ``starts`` (column ``q``) by greedy search from its links.

    Each round follows the links of the ``beam`` best vectors not yet expanded. How far a
    search must go depends on the vectors: after ``rounds``, up to ``more`` rounds follow,
    each twice as wide, until the share ``recall`` of the pairs in ``known`` is found.
    """
    state = graph.join(starts, F.col("u") == F.col("q"), "left_semi").selectExpr("u q", "v", "score", "false done")
    wanted = recall * known.count()
    for i in range(rounds + more):
        state = staged(state, "walk")
        if i >= rounds:
            if state.join(F.broadcast(known), ["q", "v"], "left_semi").count() >= wanted:
                break
            beam *= 2
        front = _best(state.where("not done"), "q", [F.desc("score"), F.col("v")], beam).select("q", F.col("v").alias("u"))
        reached = front.join(graph.select("u", "v"), "u").where("v <> q").select("q", "v", F.lit(False).alias("done"))
        met = state.select("q", "v", "done").union(reached).union(front.selectExpr("q", "u", "true")).repartition("q").groupBy("q", "v").agg(F.max("done").alias("done"))
        coded = met.join(nodes.selectExpr("node v", "code cv"), "v").join(nodes.selectExpr("node q", "code cq"), "q")
        seen = coded.select("q", "v", coded_product("cq", "cv").alias("score"), "done")
        state = _best(seen, "q", [F.desc("score"), F.col("v")], 8 * beam)
    return _best(state, "q", [F.desc("score"), F.col("v")], 240).select("q", "v")


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for rows where ``queries`` holds, the ``k`` others of largest inner product found.

    ``vectors`` has ``vec_id`` and ``embedding``. Ranks start at 1, ties go to the
    smaller id, and scores are double-precision products of the original vectors.
    See :func:`prepare` for vectors that take no part.
    """
    nodes, members = prepare(vectors)
    graph = neighbour_graph(nodes)
    asking = members.where(queries).selectExpr("vec_id query_id", "node q")
    starts = asking.select("q").distinct()
    found = walk(nodes, graph, starts, true_neighbours(nodes, starts, k)).union(starts.select("q", F.col("q").alias("v")))
    vectors = nodes.select("node", "vec")
    scored = (found.join(vectors.withColumnRenamed("node", "v"), "v").join(vectors.selectExpr("node q", "vec asked"), "q")
              .select("q", "v", inner_product("vec", "asked").alias("score")))
    few = _best(members, "node", [F.col("vec_id")], k + 1)
    order = [F.desc("score"), F.col("vec_id")]
    answers = _best(scored.join(few.withColumnRenamed("node", "v"), "v").select("q", "vec_id", "score"), "q", order, k + 1)
    ranked = asking.join(answers, "q").where("vec_id <> query_id").withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
