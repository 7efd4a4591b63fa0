"""Exact top-k maximum inner product search, with upper-bound pruning to skip most full products.

Vectors are scanned in descending norm order. By the Cauchy-Schwarz inequality, a query can stop once
its norm times the next vector's norm is below its k-th best score. For the vectors before that point,
both sides are projected onto the singular vectors, which concentrates most of an inner product in the
leading dimensions. That partial product plus the product of the residual norms is another upper bound,
and only pairs whose bound reaches the k-th best score are scored (based on Li, Chan, Yiu and Mamoulis,
"FEXIPRO: fast and exact inner product retrieval in recommender systems", 2017).

To distribute the search, the sorted vectors are split into shards and the queries into blocks. All
queries search the shard with the largest norms first. Each query is then routed only to the shards that
can still improve its results. A task holds one block and one shard at a time.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from marketframe.functions.numbers import truncating_divide
from marketframe.llm.arrays import find_runs
from marketframe.llm.frames import broadcast_if_small
from marketframe.operators.ranking import rank_all
from marketframe.workspace import truncate_lineage

# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-6
# Fraction of the vectors' total squared norm that the partial products cover.
_HEAD_ENERGY = 0.9
_QUERIES_PER_BATCH = 256
_VECTORS_PER_BATCH = 2048
_PAIRS_PER_BATCH = 4096


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    exclude_own: bool = True,
    block_size: int = 16_384,
    shard_size: int = 32_768,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. With `exclude_own`, a query skips its self-match:
    one row with the same id and embedding. Ties are broken by the lower `vec_id`. If both embeddings are
    integral, scores are exact longs that saturate on overflow; otherwise they are doubles. A task holds about
    `block_size` queries and at most `shard_size` vectors, so lower both for high-dimensional embeddings.

    Rows with a null id, a null embedding, or a null or non-finite component are skipped. Shorter and
    empty embeddings are zero-padded. Duplicate ids and duplicate rows are treated as separate queries
    and candidates. Other columns are ignored. If either input is empty, the result is empty.
    """
    if min(k, block_size, shard_size) < 1:
        raise ValueError("k, block_size and shard_size must be positive")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    ranked = truncate_lineage(
        rank_all(_filter_valid_vectors(vectors, score_type), [F.desc("norm"), "vec_id"])
    )
    n_vectors = ranked.count()
    n_cores = ranked.sparkSession.sparkContext.defaultParallelism
    # Every shard may return k rows per query, so keep shards large even if that leaves cores idle.
    shard_size = min(shard_size, max(100 * k, math.ceil(n_vectors / n_cores)))
    n_shards = math.ceil(n_vectors / shard_size)
    vectors = ranked.withColumn(
        "shard", truncating_divide(F.col("rank") - 1, shard_size)
    )
    queries = truncate_lineage(
        _index_queries(
            _filter_valid_vectors(queries, score_type),
            ranked.filter(F.lit(exclude_own)),
        )
    )
    n_blocks = max(1, math.ceil(queries.count() / block_size))
    queries = queries.withColumn("block", F.pmod(F.hash("query"), F.lit(n_blocks)))
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    is_first_shard = F.col("shard") == 0

    def search(query_df: DataFrame, vector_df: DataFrame) -> DataFrame:
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
        vector_df = vector_df.select(
            *(F.col(name).alias(name) for name in vector_df.columns)
        )
        cogrouped = query_df.groupBy("block", "shard").cogroup(
            vector_df.groupBy("block", "shard")
        )
        return cogrouped.applyInArrow(
            lambda left, right: _search_shard(left, right, k),
            f"query long, query_id long, vec_id long, score {score_type}",
        )

    first_pass = truncate_lineage(
        search(
            queries.withColumns(
                {"shard": F.lit(0).cast("long"), "floor": F.lit(-math.inf)}
            ),
            vectors.filter(is_first_shard).select("*", all_blocks),
        )
    )
    thresholds = first_pass.groupBy("query").agg(
        F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor")
    )
    shard_norms = (
        vectors.filter(~is_first_shard)
        .groupBy("shard")
        .agg(F.max("norm").alias("longest"))
    )
    routed_queries = (
        queries.join(thresholds, "query", "left")
        .fillna(-math.inf, "floor")
        .join(
            broadcast_if_small(
                shard_norms.select("*", all_blocks), n_shards * n_blocks
            ),
            "block",
        )
        .filter(
            F.col("norm") * F.col("longest") * (1 + _BOUND_TOLERANCE) >= F.col("floor")
        )
    )
    candidates = vectors.join(
        routed_queries.select("block", "shard").distinct(), "shard"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    matches = first_pass.union(search(routed_queries, candidates))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast(f"array<{element_type}>"),
        )
        .withColumn("norm", F.sqrt(squared_norm))
        .filter(F.col("vec_id").isNotNull() & (F.col("norm") < math.inf))
    )


def _index_queries(queries: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add a unique `query` key and `own_rank`, the rank of the query's self-match or 0 if it has none."""
    join_keys = ["vec_id", "checksum"]
    own_ranks = ranked.groupBy("vec_id", F.xxhash64("embedding").alias("checksum")).agg(
        F.min("rank").alias("own_rank")
    )
    return (
        queries.withColumn("checksum", F.xxhash64("embedding"))
        .join(own_ranks, join_keys, "left")
        .withColumns(
            {"query": F.monotonically_increasing_id(), "query_id": F.col("vec_id")}
        )
        .fillna(0, "own_rank")
        .drop(*join_keys)
    )


def _search_shard(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` vectors in one shard, keeping only scores at or above its `floor`."""
    score_type = queries["embedding"].type.value_type
    schema = pa.schema(
        dict.fromkeys(["query", "query_id", "vec_id"], pa.int64())
        | {"score": score_type}
    )
    results = [schema.empty_table()]
    if len(queries) and len(vectors):
        dim = max(
            1,
            *(
                pc.max(pc.list_value_length(table["embedding"])).as_py()
                for table in (queries, vectors)
            ),
        )
        # Identify vectors by their position in id order, which is unique and breaks ties the same way.
        vectors = vectors.sort_by("vec_id")
        shard = NormSortedShard(np.arange(len(vectors)), _to_matrix(vectors, dim))
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries.slice(start, _QUERIES_PER_BATCH)
            exclude_ids = (
                pc.index_in(batch["own_rank"], vectors["rank"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            rows, positions, scores = shard.search(
                _to_matrix(batch, dim), batch["floor"].to_numpy(), k, exclude_ids
            )
            query_keys = batch.select(["query", "query_id"]).take(rows)
            results.append(
                pa.table(
                    [*query_keys.columns, vectors["vec_id"].take(positions), scores],
                    schema=schema,
                )
            )
    return pa.concat_tables(results)


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    matrix = np.zeros((len(table), dim), components.dtype)
    matrix[
        np.arange(dim) < pc.list_value_length(table["embedding"]).to_numpy()[:, None]
    ] = components
    return matrix


class NormSortedShard:
    """Vectors sorted by descending norm, with the upper bounds used to prune a search.

    `scored` counts full inner products. `multiplications` counts the scalar multiplications in both
    partial and full products.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        float_vectors = vectors.astype(float)
        _, energy, singular_vectors = np.linalg.svd(
            float_vectors.T @ float_vectors, hermitian=True
        )
        self._head = singular_vectors[
            : np.searchsorted(energy.cumsum(), _HEAD_ENERGY * energy.sum()) + 1
        ].T
        norms, sketches = self._sketch(float_vectors)
        order = np.lexsort((ids, -norms))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._norms = norms[order]
        self._sketches = sketches[order]
        self.scored = self.multiplications = 0

    def search(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        exclude_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, vector ids and scores for each query's top `k` at or above its threshold."""
        norms, sketches = self._sketch(queries.astype(float))
        thresholds = thresholds.copy()
        best = np.zeros(0, int), np.zeros(0, int), np.zeros(0, queries.dtype)
        start = 0
        while start < len(self._ids):
            active = (
                norms * self._norms[start] * (1 + _BOUND_TOLERANCE) >= thresholds
            ).nonzero()[0]
            if not len(active):
                break
            # Thresholds rise fastest early in the scan, so start with small batches.
            stop = start + min(max(start, k + 1), _VECTORS_PER_BATCH)
            bounds = sketches[active] @ self._sketches[start:stop].T
            rows, columns = (bounds >= thresholds[active, None]).nonzero()
            self.multiplications += (
                bounds.size * sketches.shape[1] + len(rows) * queries.shape[1]
            )
            rows, columns = active[rows], start + columns
            scores = self._score(
                queries, rows, columns, norms.max() * self._norms[start]
            )
            mask = scores >= thresholds[rows]
            if exclude_ids is not None:
                mask &= self._ids[columns] != exclude_ids[rows]

            candidates = rows[mask], self._ids[columns[mask]], scores[mask]
            rows, ids, scores = (
                np.concatenate(pair) for pair in zip(best, candidates, strict=True)
            )
            order = np.lexsort((ids, -scores, rows))
            run_starts, run_lengths = find_runs(rows[order])
            ranks = np.arange(len(order)) - run_starts.repeat(run_lengths)
            top_k = order[ranks < k]
            kth = order[ranks == k - 1]
            best, thresholds[rows[kth]] = (
                rows[top_k],
                ids[top_k],
                scores[top_k],
            ), scores[kth]
            start = stop
        return best

    def _sketch(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the norms and low-dimensional sketches whose inner products upper-bound the exact ones."""
        norms = np.linalg.norm(vectors, axis=1)
        projections = vectors @ self._head
        residual_norms = np.linalg.norm(vectors - projections @ self._head.T, axis=1)
        return norms, np.column_stack(
            [projections, residual_norms, math.sqrt(_BOUND_TOLERANCE) * norms]
        )

    def _score(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        upper_bound: float,
    ) -> np.ndarray:
        self.scored += len(rows)
        scores = np.zeros(len(rows), queries.dtype)
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            left = queries[rows[batch]]
            right = self._vectors[columns[batch]]
            if queries.dtype.kind == "i" and upper_bound >= 2**62:
                scores[batch] = np.clip(
                    (left.astype(object) * right).sum(axis=1), 1 - 2**63, 2**63 - 1
                )
            else:
                scores[batch] = np.einsum("ij,ij->i", left, right)
        return scores
