"""Exact top-k search by inner product, as a k-nearest-neighbour join over Voronoi cells.

Vectors are embedded on a unit sphere, where a greater inner product means a smaller distance. Data
and queries are each partitioned by their nearest pivot. Summaries of the data cells give an upper
bound on the distance to a query's k-th neighbour. By the triangle inequality, a data point is a
candidate for a query group only if it lies far enough from its own pivot, so it is replicated only
to those groups. See Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins
using MapReduce" (2012).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    make_list_array,
    parent_indices,
    ranges,
    make_struct_array,
)
from tillhouse.llm.tables import with_struct_fields
from tillhouse.operators.ranking import top_rows_per_key
from tillhouse.runtime.scratch import ScratchTable

_SCORES_SCHEMA_TEMPLATE = "query_id bigint, vec_id bigint, score {}"
# Distances are square roots of rounded differences, so the bounds allow for floating-point error.
_DISTANCE_TOLERANCE = 1e-5
_VALUES_PER_BATCH = 1 << 21
_MIN_GROUPS = 4


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    integers: bool = False,
    max_pivots: int = 1024,
    tile_values: int = 1 << 22,
) -> DataFrame:
    """Return up to ``k`` rows of ``data`` with the greatest inner product for each query.

    Both inputs have ``vec_id`` and ``vector``. A query never matches the row with its own id.
    Each task processes one tile of about ``tile_values`` query components and as many data
    components, so a skewed cell is split across many tasks. The choice of pivots affects only
    performance, never the result.

    Returns:
        ``query_id``, ``rank`` (1-based, ties broken by the smaller id), ``vec_id`` and ``score``.
        The score is a double unless ``integers`` declares the components to be integers. It is
        then a bigint, exact if every product of two norms fits in a bigint, and null on overflow.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short
    vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_table = _materialize_valid_vectors(queries)
    data_table = _materialize_valid_vectors(data)
    if query_table.count and data_table.count:
        scores = VoronoiJoin(
            query_table, data_table, k, max_pivots, tile_values
        ).local_winners(integers)
    else:
        scores = queries.sparkSession.createDataFrame(
            [], _SCORES_SCHEMA_TEMPLATE.format("double")
        )
    top_k = top_rows_per_key(
        scores, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank"
    )
    score = F.col("score").try_cast("bigint" if integers else "double")
    return top_k.select("query_id", "rank", "vec_id", score)


class VoronoiJoin:
    """Partitioning plan for one search: the data each query group needs, and how it is tiled.

    The state held outside tables is bounded by ``max_pivots`` and ``k``.
    """

    def __init__(
        self,
        queries: ScratchTable,
        data: ScratchTable,
        k: int,
        max_pivots: int,
        tile_values: int,
    ) -> None:
        width = max(1, queries.measures["width"], data.measures["width"])
        self._k = k
        self._sphere = _SphereEmbedding(
            width, math.sqrt(data.measures["square"]) or 1.0
        )
        self._score_limit = math.sqrt(queries.measures["square"]) * self._sphere.norm
        tile_rows = max(1, tile_values // width)
        n_groups = min(max_pivots, max(_MIN_GROUPS, queries.count // tile_rows))
        query_pivots = self._sphere.queries(_sample_vectors(queries.rows, n_groups))
        data_pivots = self._sphere.data(
            _sample_vectors(data.rows, min(max_pivots, math.isqrt(data.count)))
        )
        assigned_queries = _assign_cells(
            queries.rows, self._sphere.queries, query_pivots
        )
        self._queries = queries.replaced_by(assigned_queries)
        self._data = data.replaced_by(
            _assign_cells(data.rows, self._sphere.data, data_pivots)
        )
        self._least_distance = self._distance_bounds(data_pivots, len(query_pivots))

        cell_sizes, radii = _compute_cell_stats(self._data.rows, len(data_pivots))
        group_sizes, _ = _compute_cell_stats(self._queries.rows, len(query_pivots))
        self._n_blocks = 1 + group_sizes // tile_rows
        self._n_shards = 1 + (self._least_distance <= radii) @ cell_sizes // tile_rows

    def replicas(self) -> DataFrame:
        """Replicate each data row once per query ``group`` that may need it."""
        min_distances = self._least_distance.T

        def find_candidate_groups(cells: pa.Array, distances: pa.Array) -> pa.Array:
            is_candidate = (
                min_distances[cells.to_numpy()] <= distances.to_numpy()[:, None]
            )
            return make_list_array(
                sizes_to_bounds(is_candidate.sum(axis=1)),
                np.nonzero(is_candidate)[1].copy(),
            )

        groups_udf = F.arrow_udf(
            find_candidate_groups, "array<bigint>"
        ).asNondeterministic()
        with_groups = self._data.rows.withColumn(
            "groups", groups_udf("cell", "distance")
        )
        return with_groups.select(
            "vec_id", "vector", F.explode("groups").alias("group")
        )

    def local_winners(self, integers: bool) -> DataFrame:
        """Return the top-k candidate scores for each query in each tile."""
        k, sphere = self._k, self._sphere
        # Doubles multiply much faster, and represent integers exactly up to 2**53.
        needs_integers = integers and 2**52 < self._score_limit < 2**63
        dtype, sql_type = (
            (np.int64, "bigint") if needs_integers else (np.float64, "double")
        )

        def assign_salt(counts: np.ndarray) -> Column:
            return F.pmod(F.hash("vec_id"), F.lit(counts.tolist())[F.col("group")])

        def explode_salts(counts: np.ndarray) -> Column:
            return F.explode(
                F.sequence(F.lit(0), F.lit(counts.tolist())[F.col("group")] - 1)
            )

        def score_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
            return _top_k_in_tile(
                tile_queries, tile_data.sort_by("vec_id"), sphere, k, dtype
            )

        queries = self._queries.rows.select(
            "vec_id", "vector", F.col("cell").alias("group")
        )
        queries = queries.withColumns(
            {
                "block": assign_salt(self._n_blocks),
                "shard": explode_salts(self._n_shards),
            }
        )
        data = self.replicas()
        data = data.withColumns(
            {
                "block": explode_salts(self._n_blocks),
                "shard": assign_salt(self._n_shards),
            }
        )
        tile_keys = "group", "block", "shard"
        tiles = queries.groupBy(*tile_keys).cogroup(data.groupBy(*tile_keys))
        return tiles.applyInArrow(score_tile, _SCORES_SCHEMA_TEMPLATE.format(sql_type))

    def _distance_bounds(self, pivots: np.ndarray, n_groups: int) -> np.ndarray:
        """Compute the lower bound on a candidate's distance to its pivot, per group and cell."""
        k, sphere = self._k, self._sphere
        nearest_to_pivots = top_rows_per_key(
            self._data.rows, ["cell"], [F.col("distance")], k + 1, "rank"
        )
        representatives = nearest_to_pivots.select("vec_id", "vector").toArrow()
        representative_ids = representatives["vec_id"].to_numpy()
        representative_points = sphere.data(representatives["vector"])

        def compute_partial_bounds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            min_distances = np.full((n_groups, len(pivots)), np.inf)
            for batch in batches:
                for rows in _batch_slices(len(batch), len(representative_ids)):
                    points = sphere.queries(batch["vector"][rows])
                    distances = _pairwise_distances(points, representative_points)
                    distances[
                        batch["vec_id"][rows].to_numpy()[:, None] == representative_ids
                    ] = np.inf
                    search_radius = (
                        np.sort(distances)[:, k - 1 : k]
                        if k <= len(representative_ids)
                        else np.inf
                    )
                    lower_bounds = (
                        _pairwise_distances(points, pivots)
                        - search_radius
                        - _DISTANCE_TOLERANCE
                    )
                    np.minimum.at(
                        min_distances, batch["cell"][rows].to_numpy(), lower_bounds
                    )
            pairs = np.flatnonzero(min_distances < np.inf)
            yield pa.record_batch(
                {"pair": pairs, "least": min_distances.ravel()[pairs]}
            )

        partial_bounds = self._queries.rows.mapInArrow(
            compute_partial_bounds, "pair bigint, least double"
        )
        pairs, min_distances = (
            partial_bounds.groupBy("pair").min("least").toArrow().columns
        )
        bounds = np.full((n_groups, len(pivots)), np.inf)
        bounds.flat[pairs.to_numpy()] = min_distances.to_numpy()
        return bounds


@dataclass(frozen=True)
class _SphereEmbedding:
    """Unit-sphere embedding for up to ``width`` dimensions and data norms of up to ``norm``."""

    width: int
    norm: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(vectors), self.width))
        matrix[parent_indices(lengths), ranges(0, lengths)] = (
            vectors.flatten().to_numpy()
        )
        return matrix

    def data(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        points = self.matrix(vectors) / self.norm
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def queries(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Embed query vectors. A zero vector stays at the origin, equidistant from all data."""
        points = np.pad(self.matrix(vectors), ((0, 0), (0, 1)))
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        return points / np.where(norms > 0, norms, 1)


def _materialize_valid_vectors(df: DataFrame) -> ScratchTable:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    vectors = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<double>")
    )
    valid = vectors.filter(F.col("vec_id").isNotNull() & (squared_norm < math.inf))
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return ScratchTable(
        deduplicated,
        "vectors",
        width=F.max(F.size("vector")),
        square=F.max(squared_norm),
    )


def _sample_vectors(df: DataFrame, size: int) -> pa.ChunkedArray:
    return df.orderBy(F.xxhash64("vec_id")).limit(size).toArrow()["vector"]


def _assign_cells(
    df: DataFrame, embed: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    """Add each vector's ``cell`` (the index of its nearest pivot) and its ``distance`` to it."""

    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        assignments = []
        for rows in _batch_slices(len(vectors), len(pivots)):
            distances = _pairwise_distances(embed(vectors[rows]), pivots)
            assignments.append(
                make_struct_array(
                    cell=distances.argmin(axis=1), distance=distances.min(axis=1)
                )
            )
        return pa.concat_arrays(assignments)

    return with_struct_fields(
        df, F.arrow_udf(find_nearest_pivots, "cell bigint, distance double")("vector")
    )


def _compute_cell_stats(
    assignments: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point count and radius of each cell."""
    stats = assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).toArrow()
    cells, *columns = (column.to_numpy() for column in stats.columns)
    sizes = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    sizes[cells], radii[cells] = columns
    return sizes, radii


def _top_k_in_tile(
    queries: pa.Table, data: pa.Table, sphere: _SphereEmbedding, k: int, dtype: type
) -> pa.Table:
    """Select each query's top k + 1 rows, then drop self-matches. ``data`` must be sorted by id."""
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    candidates = sphere.matrix(data["vector"]).T.astype(dtype)
    top_n = min(k + 1, len(data_ids))
    results = [(data_ids[:0], data_ids[:0], np.empty(0, dtype))]
    for rows in _batch_slices(len(queries) if top_n else 0, len(data_ids)):
        scores = sphere.matrix(queries["vector"][rows]).astype(dtype) @ candidates
        query_idx, data_idx = np.nonzero(
            scores >= np.partition(scores, -top_n)[:, [-top_n]]
        )
        top_idx = np.lexsort((-scores[query_idx, data_idx], query_idx))[
            ranges(0, np.bincount(query_idx)) < top_n
        ]
        query_idx = query_idx[top_idx]
        data_idx = data_idx[top_idx]
        results.append(
            (
                query_ids[rows][query_idx],
                data_ids[data_idx],
                scores[query_idx, data_idx],
            )
        )
    table = pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
    return table.filter(pc.not_equal(table["query_id"], table["vec_id"]))


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _batch_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    step = max(1, _VALUES_PER_BATCH // max(1, values_per_row))
    return (slice(start, start + step) for start in range(0, n_rows, step))
