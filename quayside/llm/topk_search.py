"""Exact top-k inner-product search with the threshold algorithm over sorted dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.staging import staged

SCALE = 1024
BLOCK_ROWS = 4096
QUERY_ROWS = 256
FIRST_DEPTH = 32
#: Blocks of queries of which a task remembers the k-th best scores; forgetting costs only time.
REMEMBERED = 20_000


def _packer(rows: int, sort: bool):
    """Pack vectors of equal length into blocks: ids, scaled integer components and, if asked,
    the sorted lists that a search reads, so that every block is sorted once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def packed(dims: int) -> pa.RecordBatch:
            ids, values = map(np.concatenate, zip(*waiting.pop(dims)))
            lists = sorted_lists(values).astype(np.uint16).tobytes() if sort else b""
            return pa.RecordBatch.from_arrays(
                [pa.array([dims], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                 pa.array([values.tobytes()], pa.binary()), pa.array([lists], pa.binary())],
                names=["dims", "ids", "components", "lists"])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lengths = np.array(batch.column(1).value_lengths().fill_null(-1))
            for dims in np.unique(lengths[lengths >= 0]):
                at = np.flatnonzero(lengths == dims)
                flat = batch.column(1).take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
                vectors = flat.astype(float).reshape(len(at), dims)
                usable = np.isfinite(vectors).all(axis=1)
                values = np.floor(SCALE * vectors[usable])
                for start in range(0, len(values), rows):
                    part = slice(start, start + rows)
                    held = waiting.setdefault(int(dims), [])
                    held.append((ids[at][usable][part], values[part]))
                    if sum(len(i) for i, _ in held) >= rows:
                        yield packed(int(dims))
        for dims in list(waiting):
            yield packed(dims)

    return pack


def sorted_lists(values: np.ndarray) -> np.ndarray:
    """Rows by ascending component, one column per dimension, and by ascending length last."""
    return np.argsort(np.column_stack([values, (values ** 2).sum(axis=1)]), axis=0, kind="stable")


def threshold_top(ids: np.ndarray, values: np.ndarray, by_value: np.ndarray, query: np.ndarray,
                  own: int, k: int, floor: float = -np.inf) -> tuple[list[tuple[int, int]], float, int]:
    """The ``k`` best ``(score, id)`` of a block, ties to smaller ids, without ``own``.

    ``by_value`` has the block's :func:`sorted_lists`. All lists are read from the end that is
    best for the query, to the same depth. A row not met yet scores at most the sum over the
    components at that depth, and at most the query's length times the length there. Reading
    stops once this can't reach the k-th score, or ``floor``, the k-th score of another block.
    Rows that share an id are one candidate with their best score. Returns also the block's
    k-th score and the number of rows scored.
    """
    used = np.flatnonzero(query)
    lists = np.column_stack([np.where(query[used] > 0, by_value[::-1, used], by_value[:, used]), by_value[::-1, -1]])
    length = np.sqrt(query @ query)
    met = ids == own
    skipped = met.sum()
    best_scores, best_ids = np.empty(0), np.empty(0, np.int64)
    depth, read = 0, 0
    while not met.all():
        ahead = lists[depth]
        bound = min(values[ahead[:-1], used] @ query[used],
                    length * np.sqrt((values[ahead[-1]] ** 2).sum()) * (1 + 1e-9))
        kth = best_scores[-1] if len(best_scores) == k else -np.inf
        if bound < max(floor, kth):
            break
        read, depth = depth, 2 * depth or FIRST_DEPTH
        if depth < len(ids):
            fresh = np.zeros(len(ids), bool)
            fresh[lists[read:depth].ravel()] = True
            fresh &= ~met
        else:
            fresh = ~met
        met |= fresh
        best_scores = np.concatenate([best_scores, values[fresh] @ query])
        best_ids = np.concatenate([best_ids, ids[fresh]])
        order = np.lexsort((best_ids, -best_scores))
        order = order[np.sort(np.unique(best_ids[order], return_index=True)[1])[:k]]
        best_scores, best_ids = best_scores[order], best_ids[order]
    kth = best_scores[-1] if len(best_scores) == k else -np.inf
    return ([(int(s), int(i)) for s, i in zip(best_scores, best_ids) if s >= floor], kth, int(met.sum() - skipped))


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[tuple[int, bytes], np.ndarray] = {}
        for batch in batches:
            for dims, ids, components, lists, query_dims, query_ids, queries in zip(
                    *(batch.column(i) for i in range(7))):
                dims = dims.as_py()
                if dims != query_dims.as_py():
                    continue
                ids, query_ids = (np.frombuffer(b.as_py(), np.int64) for b in (ids, query_ids))
                values = np.frombuffer(components.as_py()).reshape(len(ids), dims)
                by_value = np.frombuffer(lists.as_py(), np.uint16).reshape(len(ids), dims + 1)
                if len(floors) > REMEMBERED:
                    floors.clear()
                floor = floors.setdefault((dims, query_ids.tobytes()), np.full(len(query_ids), -np.inf))
                found = []
                for at, query in enumerate(np.frombuffer(queries.as_py()).reshape(len(query_ids), dims)):
                    own = int(query_ids[at])
                    top, kth, _ = threshold_top(ids, values, by_value, query, own, k, floor[at])
                    floor[at] = max(floor[at], kth)
                    found += [(own, score, vec) for score, vec in top]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c] for row in found], pa.int64()) for c in range(3)],
                    names=["query_id", "score", "vec_id"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors of highest inner product for every row of ``vectors`` that is a query.

    Components are scaled to the integers ``floor(1024 * x)``; sums stay exact up to 2**53.
    Returns ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``, never the
    query's own id, and fewer than ``k`` rows only if there are fewer candidates. Rows without
    a ``vec_id``, null vectors and those with a null or non-finite component take no part, and
    vectors are compared with those of the same length only. Rows that share an id count as
    one, with the best score of any of them; other columns are ignored.

    The stated queries, in blocks, meet all blocks of vectors. Only a block's best ``k`` rows per
    query leave it, and only if they reach the best k-th score that the task has seen.
    """
    rows = (vectors.where("vec_id is not null")
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")))
    schema = "dims int, ids binary, components binary, lists binary"
    blocks = staged(rows.mapInArrow(_packer(BLOCK_ROWS, sort=True), schema), "blocks")
    queries = staged(rows.where(is_query).mapInArrow(_packer(QUERY_ROWS, sort=False), schema).drop("lists"), "queries")
    found = (blocks.crossJoin(queries.toDF("query_dims", "query_ids", "queries"))
             .mapInArrow(_searcher(k), "query_id long, score long, vec_id long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best matches in the whole ``embeddings`` table for each hundredth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 100 == 0)
