"""Nearest vectors by inner product from balanced posting lists.

Vectors are filed under their nearest cluster centre; those near a border are
filed under several. A query reads the lists whose centres are not much farther
away than the nearest one; where few are wanted, a graph over the centres finds
them without looking at all. Scores are exact, so only a neighbour in a list that
was not read can be missed. How many lists that takes depends on the vectors and
their number, so it is measured: some queries are first compared with every vector.

Equal vectors are filed and scored once, with the least ids that hold them, so
one vector that fills the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.centroid_graph import CentroidGraph, balanced_centres
from deskmetrics.llm.tables import stored

SAMPLED_VECTORS = 65_536  # the centres are fitted on at most about so many
LIST_VECTORS = 128  # wanted in a list; more once the sample is used up
SAMPLED_PER_LIST = 16
FILED_UNDER = 4
BORDER = 1.1  # also filed under centres at most this much farther than the nearest
READ_LISTS = 48  # at least, if they are worth reading
WORTH_READING = 1.5  # the same as BORDER for the lists that a query reads, at least
WANTED_RECALL = 0.97  # of the true neighbours of the compared queries
COMPARED_QUERIES = 256
BLOCK = 4096
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def _valid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can take part."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("vector") == (usual["size"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a column of equally long arrays."""
    return column.flatten().to_numpy().reshape(len(column), -1)


class _Space:
    """Vectors placed so that a greater inner product is a smaller distance.

    Each vector gets one more component that makes all equally long; queries get
    a zero there and the same length.
    """

    def __init__(self, longest: float):
        self.longest = longest

    def vectors(self, given: np.ndarray) -> np.ndarray:
        rest = np.maximum(1 - ((given / self.longest) ** 2).sum(1), 0)
        return np.column_stack([given / self.longest, np.sqrt(rest)]).astype(np.float32)

    def queries(self, given: np.ndarray) -> np.ndarray:
        scaled = given / np.abs(given).max(axis=1, keepdims=True)
        scaled /= np.sqrt((scaled**2).sum(1, keepdims=True))
        return np.column_stack([scaled, np.zeros(len(given))]).astype(np.float32)


def _fit(classes: DataFrame) -> tuple[_Space, CentroidGraph]:
    """Centres for about LIST_VECTORS vectors each, from a sample chosen by hash."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = classes.agg(F.count("*"), F.max(length)).first()
    lists = max(1, min(n // LIST_VECTORS, SAMPLED_VECTORS // SAMPLED_PER_LIST))
    wanted = min(SAMPLED_VECTORS, lists * 4 * SAMPLED_PER_LIST)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    sample = classes.filter(draw < min(1.0, 1.1 * wanted / n) * (1 << 30)).select("vector").limit(SAMPLED_VECTORS)
    space = _Space(longest)
    points = np.concatenate([space.vectors(_matrix(part)) for part in sample.toArrow().column("vector").chunks if len(part)])
    return space, CentroidGraph(balanced_centres(points, min(lists, len(points))))


def _filed(
    rows: DataFrame, graph: CentroidGraph, place, most: int, ratio: float, sizes: np.ndarray | None = None, least: int = 0
) -> DataFrame:
    """``rows`` of ``id``, ``least`` and ``vector`` with the ``lists`` they belong to.

    With ``sizes``, the vectors nearest to each centre, the next nearest lists are
    added until those of a row hold at least ``least`` different vectors.
    """
    looked_at = most
    if sizes is not None:
        # Even the smallest lists, so many of them, hold enough.
        looked_at = max(most, int(np.searchsorted(np.cumsum(np.sort(sizes)), least)) + 1)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near, far = graph.nearest(place(_matrix(batch.column("vector"))), looked_at)
            belongs = (far <= ratio * far[:, :1] + 1e-6) & (np.arange(near.shape[1]) < most)
            if sizes is not None:
                belongs |= np.cumsum(sizes[near], axis=1) - sizes[near] < least
            ends = np.append(0, np.cumsum(belongs.sum(axis=1)))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(near[belongs], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "least", "vector", "lists"])

    return rows.select("id", "least", "vector").mapInArrow(file, "id long, least long, vector array<double>, lists array<int>")


def _true_neighbours(asked: pa.Table, vectors: DataFrame, k: int) -> DataFrame:
    """``query`` (a row of ``asked``) and ``id`` of its ``k`` best others among all vectors."""
    own, points = asked.column("id").to_numpy(), _matrix(asked.column("vector").combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = np.zeros((len(own), 0), np.int64), np.zeros((len(own), 0))
        for batch in batches:
            if not batch.num_rows:
                continue
            here = batch.column("id").to_numpy()
            found = np.where(own[:, None] == here, -np.inf, points @ _matrix(batch.column("vector")).T)
            ids = np.concatenate([ids, np.broadcast_to(here, found.shape)], axis=1)
            scores = np.concatenate([scores, found], axis=1)
            best = np.argsort(-scores, axis=1)[:, :k]
            ids, scores = np.take_along_axis(ids, best, axis=1), np.take_along_axis(scores, best, axis=1)
        query, nth = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query, ids[query, nth], scores[query, nth])], ["query", "id", "score"])

    found = vectors.select("id", "vector").mapInArrow(compare, "query long, id long, score double")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("nth", nth).filter(F.col("nth") <= k).select("query", "id")


def _until_found(graph: CentroidGraph, points: np.ndarray, true: pd.DataFrame, most: int, ratio: float) -> int:
    """``most``, raised until the search that queries use finds WANTED_RECALL of the neighbours.

    ``true`` has a row for each ``list`` that holds a neighbour ``id`` of the point
    ``query``. With many centres that search follows the graph and may miss some.
    """
    total = len(graph.centres)
    while most < total:
        near, far = graph.nearest(points, most)
        query, nth = np.nonzero(far <= ratio * far[:, :1] + 1e-6)
        found = np.isin(true["query"].to_numpy() * total + true["list"].to_numpy(), query * total + near[query, nth])
        if pd.Series(found).groupby([true["query"].to_numpy(), true["id"].to_numpy()]).any().mean() >= WANTED_RECALL:
            break
        most += most // 2 + 1
    return min(most, total)


def _reach(queries: DataFrame, filed: DataFrame, graph: CentroidGraph, place, k: int) -> tuple[int, float]:
    """How many lists a query has to read, and how much farther than the nearest they
    may be, to find WANTED_RECALL of the neighbours."""
    asked = queries.select("id", "vector").orderBy(F.xxhash64("id")).limit(COMPARED_QUERIES).toArrow()
    if not asked.num_rows or len(graph.centres) == 1:
        return READ_LISTS, WORTH_READING
    true = _true_neighbours(asked, filed, k).join(filed.select("id", "lists"), "id").select("query", F.explode("lists").alias("list"), "id")
    true = true.toPandas()
    points = place(_matrix(asked.column("vector").combine_chunks()))
    near, far = graph.nearest(points, len(graph.centres))
    true["place"] = np.argsort(near, axis=1)[true["query"], true["list"]]
    first = true.groupby(["query", "id"])["place"].min()
    query, places = first.index.get_level_values("query"), first.to_numpy()
    if not len(places):
        return READ_LISTS, WORTH_READING
    # Half of what may be missed is left to the distance, the rest to the number of lists.
    farther = far[query, places] / np.maximum(far[query, 0], 1e-6)
    ratio = max(WORTH_READING, float(np.quantile(farther, (1 + WANTED_RECALL) / 2, method="higher")))
    needed = np.sort(np.where(farther <= ratio, places, len(graph.centres) - 1))
    most = max(READ_LISTS, int(needed[int(np.ceil(WANTED_RECALL * len(needed))) - 1]) + 1)
    return _until_found(graph, points, true, most, ratio), ratio


def _scored(queries: DataFrame, vectors: DataFrame, best: int) -> DataFrame:
    """The ``best`` vectors of each list for each query that reads it.

    Long lists are scored in blocks, each against the list's queries in blocks.
    """

    def parts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = rows.withColumn("list", F.explode("lists")).drop("lists")
        sizes = rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        return rows.join(sizes, "list").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts"), sizes

    (asked, asked_parts), (filed, filed_parts) = parts(queries), parts(vectors)
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asked = asked.withColumnRenamed("part", "q_part").join(filed_parts, "list").withColumn("part", every("parts"))
    filed = filed.join(asked_parts, "list").withColumn("q_part", every("parts"))

    def score(few: pa.Table, block: pa.Table) -> pa.Table:
        few, block = few.combine_chunks(), block.combine_chunks()
        found = np.zeros((0, 0))
        if few.num_rows and block.num_rows:
            a, b = (_matrix(t.column("vector").combine_chunks()) for t in (few, block))
            found = a @ b.T
        ids, least = block.column("id").to_numpy(), block.column("least").to_numpy()
        order = np.lexsort((np.broadcast_to(least, found.shape), -found), axis=1)[:, :best] if found.size else np.zeros((0, 0), int)
        rows = np.repeat(np.arange(len(order)), order.shape[1])
        chosen = order.ravel()
        columns = [few.column("id").to_numpy()[rows], ids[chosen], least[chosen], found[rows, chosen]]
        return pa.table(columns, ["query", "id", "least", "score"])

    keys = ["list", "part", "q_part"]
    sides = [t.select(*keys, "id", "least", "vector").groupBy(*keys) for t in (asked, filed)]
    return sides[0].cogroup(sides[1]).applyInArrow(score, "query long, id long, least long, score double")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors
    with the largest inner product for every row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Every row but the query's own is a
    candidate, also one with the same id or the same vector; ties go to the
    smaller id. Vectors that are NULL, all zero, of unusual length or hold a NULL,
    NaN or infinite component take no part.
    """
    valid = _valid(vectors)
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = stored(valid.withColumn("nth", nth).filter(F.col("nth") <= k + 1), "vectors")
    # One class for each different vector, numbered because an id may hold several.
    classes = members.filter("nth = 1").select(F.monotonically_increasing_id().alias("id"), F.col("vec_id").alias("least"), "vector")
    classes = stored(classes, "vector-classes")
    if classes.isEmpty():
        return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)
    members = members.select("vector", "vec_id").join(classes, "vector").select("id", "vec_id")

    asking = stored(valid.filter(is_query).join(classes, "vector").select("id", F.col("vec_id").alias("query_id")), "queries")
    space, graph = _fit(classes)
    queries = classes.join(asking.select("id").distinct(), "id", "left_semi")
    filed = stored(_filed(classes, graph, space.vectors, FILED_UNDER, BORDER), "filed-vectors")
    most, ratio = _reach(queries, filed, graph, space.queries, k)
    sizes = np.zeros(len(graph.centres), np.int64)
    for number, size in filed.groupBy(F.col("lists")[0]).count().collect():
        sizes[number] = size
    reading = stored(_filed(queries, graph, space.queries, most, ratio, sizes, k + 1), "reading-queries")
    found = _scored(reading, filed, k + 1)
    found = found.groupBy("query", "id", "least").agg(F.max("score").alias("score"))

    def best(rows: DataFrame, tie: str) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), tie)
        return rows.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k + 1)

    rows = best(best(found, "least").drop("nth").join(members, "id"), "vec_id")
    lists = rows.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "id", "vec_id", "score"))).alias("near"))

    # Each query row leaves out one entry that looks like itself, if there is one.
    own = F.array_position(
        F.transform("near", lambda n: (n["id"] == F.col("id")) & (n["vec_id"] == F.col("query_id"))), True
    )
    answers = asking.join(lists, asking["id"] == lists["query"]).withColumn("own", own)
    answers = answers.select("query_id", "own", F.explode("near").alias("n")).filter("n.nth != own")
    rank = F.col("n.nth") - F.when((F.col("own") > 0) & (F.col("n.nth") > F.col("own")), 1).otherwise(0)
    return answers.select("query_id", rank.cast("int").alias("rank"), "n.vec_id", "n.score").filter(F.col("rank") <= k)
