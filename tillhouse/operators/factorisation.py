"""Implicit-feedback matrix factorisation by alternating least squares (ALS), keyed by original ids.

Implements the model from Hu, Koren and Volinsky, "Collaborative filtering for implicit feedback
datasets" (2008). MLlib's ALS solves each item in a single task and initialises factors per block.
This implementation initialises factors from the ids and builds the normal equations of hot ids
from partial sums. Factors are quantised to a power-of-two step, so the sums are exact and
independent of summation order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import SALT, salted_join, with_salt
from tillhouse.operators.skew import find_hot_keys_for_each
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.runtime.shipping import register_pickle_by_value
from tillhouse.runtime.sizes import fits_broadcast

register_pickle_by_value(__name__)

_QUANTISATION_STEP = 2.0**-14
_ROWS_PER_BATCH = 4096

_Batches = Iterator[pa.RecordBatch]


def factorise(
    interactions: DataFrame,
    *,
    rank: int,
    penalty: float,
    confidence: float,
    sweeps: int,
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user and item factors, each with ``id`` and ``features`` columns.

    Args:
        interactions: a non-empty, materialised table of distinct, non-null (``user``, ``item``)
            pairs.
        rank: the number of latent factors.
        penalty: the L2 regularisation strength, scaled by each id's interaction count.
        confidence: the extra weight of an observed interaction relative to an unobserved one.
        sweeps: the number of ALS iterations. This hyperparameter limits overfitting through early
            stopping and does not depend on the data size.
    """
    hot_keys = dict(
        zip(
            ("user", "item"), find_hot_keys_for_each(interactions, [["user"], ["item"]])
        )
    )
    initial_vector = F.transform(
        F.lit(list(range(rank))),
        lambda n: F.xxhash64("id", n) % 2**12 * _QUANTISATION_STEP,
    )
    initial_factors = (
        interactions.select(F.col("item").alias("id"))
        .distinct()
        .withColumn("features", initial_vector)
    )
    initial_factors = initial_factors.withColumn(
        "sums", F.lit(None).cast("array<double>")
    )
    factor_tables = {"user": [], "item": [_solve_and_store(initial_factors, iter)]}

    for side, fixed_side in [("user", "item"), ("item", "user")] * sweeps + [
        ("user", "item")
    ]:
        fixed_factors = _union_factors(factor_tables[fixed_side]).toDF(
            fixed_side, "features"
        )
        gram = np.sum(
            [
                part
                for table in factor_tables[fixed_side]
                for part in table.measures["grams"]
            ],
            axis=0,
        )
        solver = _NormalEquationSolver(gram, penalty, confidence)
        keys_to_salt = None if fits_broadcast(fixed_factors) else hot_keys[fixed_side]
        terms = salted_join(
            interactions, fixed_factors, [fixed_side], "inner", keys_to_salt
        ).withColumn(SALT, F.lit(0))
        if hot_keys[side] is not None:
            terms = with_salt(terms, [side], hot_keys[side])
        terms = terms.select(side, SALT, "features").toDF("id", "part", "features")
        updated_tables = [_solve_and_store(_partition_by_id(terms), solver.run)]
        if hot_keys[side] is not None:
            partial_sums = (
                updated_tables[0]
                .rows.select("id", F.lit(0).alias("part"), "sums")
                .dropna()
            )
            updated_tables.append(
                _solve_and_store(_partition_by_id(partial_sums), solver.run)
            )
        for table in factor_tables[side]:
            table.discard()
        factor_tables[side] = updated_tables
    return _union_factors(factor_tables["user"]), _union_factors(factor_tables["item"])


def _union_factors(tables: list[ScratchTable]) -> DataFrame:
    return (
        reduce(DataFrame.union, (table.rows for table in tables)).drop("sums").dropna()
    )


def _partition_by_id(terms: DataFrame) -> DataFrame:
    return terms.repartition("id", "part").sortWithinPartitions("id")


def _solve_and_store(
    df: DataFrame, solve: Callable[[_Batches], _Batches]
) -> ScratchTable:
    """Apply ``solve`` to ``df``, materialise the result and collect per-task Gram matrices.

    Each task emits the upper triangle of its partial Gram matrix (``X.T @ X`` for its factors
    ``X``) in an extra row with a null id.
    """

    def solve_partition(batches: _Batches) -> _Batches:
        gram, schema = 0, None
        for batch in solve(batches):
            if len(features := batch["features"].drop_null()):
                matrix = features.flatten().to_numpy().reshape(len(features), -1)
                gram = gram + np.einsum("ij,ik->jk", matrix, matrix)
                schema = batch.schema
            yield batch
        if schema:
            yield pa.RecordBatch.from_pylist(
                [{"sums": gram[np.triu_indices_from(gram)]}], schema
            )

    output_schema = (
        f"id {dict(df.dtypes)['id']}, features array<double>, sums array<double>"
    )
    grams = F.collect_list(F.when(F.col("id").isNull(), F.col("sums")))
    return ScratchTable(
        df.mapInArrow(solve_partition, output_schema), "factors", grams=grams
    )


@dataclass(frozen=True)
class _NormalEquationSolver:
    """Accumulates and solves normal equations, given the fixed side's ``gram`` (upper triangle)."""

    gram: np.ndarray
    penalty: float
    confidence: float

    def run(self, batches: _Batches) -> _Batches:
        """Yield ``features`` for each id, or partial ``sums`` if its ``part`` is non-zero.

        The input must be sorted by id.
        """
        pending_key = pending_sums = None
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(offset, _ROWS_PER_BATCH)
                keys = chunk.select(["id", "part"])
                sums = self._terms(chunk)
                if pending_key is not None:
                    keys = pa.concat_batches([pending_key, keys])
                    sums = np.vstack([pending_sums, sums])
                run_starts = np.append(
                    0, pc.run_end_encode(keys["id"]).run_ends.to_numpy()[:-1]
                )
                keys = keys.take(run_starts)
                sums = np.add.reduceat(sums, run_starts)
                pending_key, pending_sums = keys[-1:], sums[-1:]
                yield self._finish(keys[:-1], sums[:-1])
        if pending_key is not None:
            yield self._finish(pending_key, pending_sums)

    @property
    def _rank(self) -> int:
        return int(np.sqrt(2 * len(self.gram)))

    def _terms(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each row's count, right-hand side and left-hand side (upper triangle only)."""
        values = batch.columns[-1].flatten().to_numpy().reshape(len(batch), -1)
        if "sums" in batch.schema.names:
            return values
        row, column = np.triu_indices(self._rank)
        return np.column_stack(
            [np.ones(len(batch)), values, values[:, row] * values[:, column]]
        )

    def _finish(self, keys: pa.RecordBatch, sums: np.ndarray) -> pa.RecordBatch:
        counts, rhs, upper = np.split(sums, [1, 1 + self._rank], axis=1)
        row, column = np.triu_indices(self._rank)
        lhs = np.empty((len(sums), self._rank, self._rank))
        upper = (
            self.gram
            + self.confidence * upper
            + self.penalty * counts * (row == column)
        )
        lhs[:, row, column] = lhs[:, column, row] = upper
        features = np.linalg.solve(lhs, (1 + self.confidence) * rhs[..., None])[..., 0]
        is_partial = keys["part"].to_numpy() != 0
        return pa.record_batch(
            {
                "id": keys["id"],
                "features": _rows(
                    np.rint(features / _QUANTISATION_STEP) * _QUANTISATION_STEP,
                    is_partial,
                ),
                "sums": _rows(sums, ~is_partial),
            }
        )


def _rows(matrix: np.ndarray, is_null: np.ndarray) -> pa.ListArray:
    offsets = pa.array(np.append(0, np.cumsum(~is_null)) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, matrix[~is_null].ravel(), mask=pa.array(is_null)
    )
