"""Exact top-k search by inner product, block by block.

Vectors are cut into segments, and within a segment into blocks of vectors with the same leading
term. A block knows the largest and smallest value of each of its terms. Their products with a
query, summed, bound every score in the block. Each query visits blocks in the order of their
bounds and stops at the first that can't reach its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_VECTORS = 8192
BLOCK_VECTORS = 256
QUERY_VECTORS = 1024


def top_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each query its k best vectors other than itself: query ids, vector ids, scores.

    Of equal scores the smaller id counts as better.
    """
    order = np.argsort(np.abs(vectors).argmax(axis=1) if vectors.shape[1] else ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    cuts = range(0, len(ids), BLOCK_VECTORS)
    highest = np.stack([vectors[i : i + BLOCK_VECTORS].max(axis=0) for i in cuts])
    lowest = np.stack([vectors[i : i + BLOCK_VECTORS].min(axis=0) for i in cuts])
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)  # the k best scores so far, in no order
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    rows = np.arange(len(queries))
    for step in range(len(cuts)):
        rows = rows[bounds[rows, visits[rows, step]] >= best[rows].min(axis=1)]
        for block in np.unique(visits[rows, step]):
            mine = rows[visits[rows, step] == block]
            part = slice(block * BLOCK_VECTORS, (block + 1) * BLOCK_VECTORS)
            scores = queries[mine] @ vectors[part].T
            scores[query_ids[mine, None] == ids[part]] = -np.inf
            best[mine] = -np.partition(-np.concatenate([best[mine], scores], axis=1), k - 1, axis=1)[:, :k]
            q, v = np.nonzero((scores >= best[mine].min(axis=1)[:, None]) & (scores > -np.inf))
            found.append(_first_of_each(mine[q], ids[part][v], scores[q, v], k))
    if not found:
        return (np.empty(0, np.int64),) * 3
    q, v, s = _first_of_each(*map(np.concatenate, zip(*found, strict=True)), k)
    return query_ids[q], v, s.astype(np.int64)


def _first_of_each(q: np.ndarray, v: np.ndarray, s: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((v, -s, q))
    q, v, s = q[order], v[order], s[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], v[rank < k], s[rank < k]


def _packed(vectors: DataFrame, packs: int) -> DataFrame:
    """Vectors gathered by the hash of their id into packs, one row for each pack and dimension."""

    def pack(table: pa.Table) -> pa.Table:
        sizes = np.array([len(v) for v in table["values"]])
        rows = []
        for n in np.unique(sizes):
            part = table.filter(pa.array(sizes == n))
            values = part["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            rows.append((table["pack"][0].as_py(), int(n), part["id"].to_numpy().tobytes(), np.floor(256 * values).tobytes()))
        return pa.table(dict(zip(("pack", "terms", "ids", "codes"), map(list, zip(*rows, strict=True)), strict=True)))

    number = F.pmod(F.xxhash64("id"), F.lit(packs)).alias("pack")
    return vectors.select(number, "id", "values").repartition(packs, "pack").groupBy("pack").applyInArrow(pack, "pack long, terms long, ids binary, codes binary")


def nearest(vectors: DataFrame, every: int, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest score for each query.

    A component x counts as the whole number ``floor(256 * x)``; the score is the inner product
    of these. Queries are the vectors whose id is divisible by ``every``; all vectors of the same
    length but the query itself are candidates. Vectors that are NULL or hold a NULL, infinite or
    NaN component take no part, nor do NULL ids. Returns ``query_id, rank, vec_id, score``, equal
    scores by id. Scores are exact up to 2 ** 53.
    """
    unfit = F.exists("values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("values")).where(
        F.col("id").isNotNull() & F.col("values").isNotNull() & ~unfit
    )
    asked = usable.where(F.col("id") % every == 0)
    n, n_asked = usable.agg(F.count(F.lit(1)), F.count_if(F.col("id") % every == 0)).first()
    segments = -(-n // SEGMENT_VECTORS) or 1
    all_segments = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(segments - 1).cast("long")))
    queries = _packed(asked, -(-n_asked // QUERY_VECTORS) or 1).select(
        "terms", F.col("ids").alias("query_ids"), F.col("codes").alias("queries"), all_segments.alias("pack")
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                codes = [np.frombuffer(row[c], np.float64).reshape(-1, row["terms"]) if row["terms"] else np.zeros((len(i), 0)) for c, i in (("queries", own), ("codes", ids))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, top_scores(own, codes[0], ids, codes[1], k))), ["query_id", "vec_id", "score"])

    # Every segment gets a copy of all queries. Spark's size estimate misses these copies and would have the
    # driver collect them for a broadcast.
    found = queries.hint("merge").join(_packed(usable, segments), ["pack", "terms"]).mapInArrow(score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
