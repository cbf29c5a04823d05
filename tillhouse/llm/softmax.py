"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal with per-coordinate learning rates and elastic-net penalties, from
McMahan et al., "Ad click prediction: a view from the trenches" (2013). Shards of the examples are
trained in parallel, and their optimiser states are averaged after each cycle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    make_list_array,
    parent_indices,
    make_struct_array,
)

FEATURES_SCHEMA = "indices array<int>, values array<float>"

_BANDS_PER_DOUBLING = 16


@dataclass(frozen=True)
class SparseRows:
    """Feature vectors in CSR format: ``indices`` and ``values``, with row offsets in ``bounds``."""

    bounds: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, features: pa.StructArray) -> "SparseRows":
        """Read an Arrow column of type ``FEATURES_SCHEMA``."""
        indices, values = features.flatten()
        bounds = sizes_to_bounds(indices.value_lengths().to_numpy())
        return cls(bounds, indices.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow column of type ``FEATURES_SCHEMA``."""
        return make_struct_array(
            indices=make_list_array(self.bounds, self.indices.astype(np.int32)),
            values=make_list_array(self.bounds, self.values.astype(np.float32)),
        )


@dataclass(frozen=True)
class SoftmaxModel:
    """A fitted model. ``slots`` maps each feature to its row of ``weights``, or -1 if all are zero."""

    slots: np.ndarray
    weights: np.ndarray

    def logits(self, features: SparseRows) -> np.ndarray:
        """Compute the logit for each row and class."""
        slots = self.slots[features.indices]
        active_idx = np.flatnonzero(slots >= 0)
        slots, values, row_idx = (
            slots[active_idx],
            features.values[active_idx],
            parent_indices(np.diff(features.bounds))[active_idx],
        )
        n_rows = len(features.bounds) - 1
        class_logits = [
            np.bincount(row_idx, weights[slots] * values, n_rows)
            for weights in self.weights.T
        ]
        return np.stack(class_logits, axis=1).astype(np.float64)


def log_probabilities(logits: np.ndarray) -> np.ndarray:
    """Compute the log-softmax along the last axis."""
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """An FTRL trainer and its hyperparameters. Results do not depend on input partitioning.

    Attributes:
        rate: the base learning rate.
        l1: the L1 penalty, which keeps weights at zero until there is enough evidence for them.
        l2: the L2 penalty.
        shards: the number of parallel training tasks.
        cycles: the number of training rounds, each followed by averaging the shard states.
        passes: the number of epochs per shard in each cycle.
    """

    rate: float
    l1: float
    l2: float
    shards: int = 4
    cycles: int = 3
    passes: int = 2

    def fit(self, examples: DataFrame, n_features: int, n_classes: int) -> SoftmaxModel:
        """Train on a bounded, materialised table of ``label`` (0-based), ``features`` and ``draw``.

        ``draw`` is a hash that determines each example's shard and training order.
        """
        # A sample contains the smallest ``draw`` values of each label, so rehash to mix the labels.
        rehashed = examples.withColumn("draw", F.xxhash64("draw", "label"))
        by_shard = rehashed.withColumn(
            "shard", F.pmod("draw", F.lit(self.shards))
        ).groupBy("shard")
        state = np.zeros((n_features, 2, n_classes), np.float32)
        for _ in range(self.cycles):
            states_df = by_shard.applyInArrow(
                _make_train_fn(self, state), "shard bigint, state binary"
            )
            shard_states = states_df.toArrow().sort_by("shard")["state"]
            if len(shard_states):
                state_sum = sum(
                    np.frombuffer(shard_state.as_buffer(), np.float32)
                    for shard_state in shard_states
                )
                state = state_sum.reshape(state.shape) / len(shard_states)
        weights = self.weights(state)
        is_active = weights.any(axis=1)
        slots = np.where(is_active, np.cumsum(is_active) - 1, -1).astype(np.int32)
        return SoftmaxModel(slots, np.asfortranarray(weights[is_active]))

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights from the adjusted gradient sums and gradient norms."""
        gradient_sums, norms = state[:, 0], state[:, 1]
        soft_thresholded = np.clip(gradient_sums, -self.l1, self.l1) - gradient_sums
        return soft_thresholded / ((1 + norms) / self.rate + self.l2)

    def learn(
        self, state: np.ndarray, label: int, indices: np.ndarray, values: np.ndarray
    ) -> None:
        """Update ``state`` in place with one example."""
        active_state = state.take(indices, axis=0)
        weights = self.weights(active_state)
        errors = np.exp(log_probabilities(values @ weights))
        errors[label] -= 1
        gradients = values[:, None] * errors
        norms = np.sqrt(active_state[:, 1] ** 2 + gradients**2)
        active_state[:, 0] += (
            gradients - (norms - active_state[:, 1]) / self.rate * weights
        )
        active_state[:, 1] = norms
        state[indices] = active_state


def bounded_sample(
    labelled_df: DataFrame, n_labels: int, max_per_label: int
) -> DataFrame:
    """Sample the rows for up to ``max_per_label`` distinct ``draw`` hashes per ``label``.

    Hashes are counted in narrow log-scale bands of magnitude, and whole bands are selected in
    ascending order.
    """
    band = F.floor(
        _BANDS_PER_DOUBLING * F.log2(1 + F.abs(F.col("draw").cast("double")))
    )
    histogram = np.zeros((n_labels, 64 * _BANDS_PER_DOUBLING), np.int64)
    band_counts = labelled_df.groupBy("label", band).agg(F.count_distinct("draw"))
    for label, band_idx, count in band_counts.collect():
        histogram[label, band_idx] = count
    n_bands = (histogram.cumsum(axis=1) <= max_per_label).sum(axis=1)
    return labelled_df.filter(band < F.get(F.lit(n_bands.tolist()), "label"))


def _make_train_fn(
    trainer: Ftrl, initial_state: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    def train_shard(examples: pa.Table) -> pa.Table:
        state = initial_state.copy()
        sorted_examples = sorted(_iter_examples(examples), key=itemgetter(0))
        for _, *example in sorted_examples * trainer.passes:
            trainer.learn(state, *example)
        return pa.table({"shard": examples["shard"][:1], "state": [state.tobytes()]})

    return train_shard


def _iter_examples(
    table: pa.Table,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(draw, label, indices, values)`` for each row, without copying the feature arrays."""
    for batch in table.to_batches():
        rows = SparseRows.from_arrow(batch["features"])
        features = (
            np.split(column, rows.bounds[1:-1])
            for column in (rows.indices, rows.values)
        )
        yield from zip(batch["draw"].to_pylist(), batch["label"].to_pylist(), *features)
