"""Data-parallel training of the network by iterative parameter mixing (McDonald, Hall and Mann, 2010).

Rows are randomly partitioned into shards. Each epoch is one Spark job: every shard starts from the same weights
and runs its own mini-batch updates, then the results are averaged, weighted by row count. Training data never leaves
the executors. Each task is a pure function of its shard and the epoch's weights, so failed tasks are safe to retry.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.config import DEFAULT_SEED, DEFAULT_SHARDS
from centrate.functions.names import wide_column
from centrate.functions.values import value_array
from centrate.models.adam import (
    AdamTrainer,
    Shapes,
    as_layers,
    initial_state,
    layer_shapes,
)
from centrate.models.network import NetworkModel, as_matrix
from centrate.models.scaler import Scaler
from centrate.operators.moments import Moments

HISTORY_FIELDS = "epoch int, train_mse double, train_mae double, validation_mse double, validation_mae double"

# Maximum number of shard results summed at one node of the tree reduction.
FAN_IN = 64

_SUMS_SCHEMA = "sums binary"


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters. Jobs save this with the model as the ``recipe`` report.

    ``shards`` is the number of parallel training tasks, independent of the row count. More shards make an epoch faster
    but give each shard fewer steps. Aim for at least a few hundred rows per shard and, on a large cluster, a core each.
    """

    FIELDS: ClassVar[str] = (
        "hidden array<int>, learning_rate double, epochs int, batch_size int, seed bigint, shards int"
    )

    hidden: tuple[int, int] = (128, 64)
    learning_rate: float = 0.001
    epochs: int = 50
    batch_size: int = 32
    seed: int = DEFAULT_SEED
    shards: int = DEFAULT_SHARDS


class EpochMetrics(NamedTuple):
    """End-of-epoch error metrics on the full training and validation sets; None for an empty set."""

    epoch: int
    train_mse: float | None
    train_mae: float | None
    validation_mse: float | None
    validation_mae: float | None


def fit_network(
    df: DataFrame,
    label: str,
    is_validation: Column,
    scaler: Scaler,
    train_moments: Moments,
    recipe: NetworkConfig,
) -> tuple[NetworkModel, list[EpochMetrics]]:
    """Train on distinct wide rows with finite values. Rows matching ``is_validation`` are only used for evaluation.

    ``train_moments`` holds the moments of the remaining rows, with the label as the last column.
    """
    shapes = layer_shapes(len(scaler.feature_names), recipe.hidden)
    steps_per_epoch = math.ceil(train_moments.count / recipe.shards / recipe.batch_size)
    sharded_df = (
        df.select(
            value_array(
                [
                    *scaler.scaled_columns(),
                    wide_column(label),
                    is_validation.cast("double"),
                ]
            ).alias("values"),
            F.xxhash64(F.lit(recipe.seed), *df.columns).alias("deal"),
        )
        .repartition(recipe.shards, "deal")
        .sortWithinPartitions("deal")
        .select("values")
        .persist()
    )
    state = initial_state(shapes, train_moments.means[-1], recipe.seed)
    history = []
    try:
        # Each pass evaluates its starting weights, so only the last epoch needs a separate evaluation pass.
        for epoch in range(recipe.epochs + 1):
            process_shard = partial(
                _evaluate_and_train_shard,
                state,
                shapes,
                recipe,
                epoch,
                epoch * steps_per_epoch,
            )
            sums = _tree_sum(
                sharded_df.mapInArrow(process_shard, _SUMS_SCHEMA), recipe.shards
            )
            train_sums, validation_sums, weighted_states = np.split(sums, [3, 6])
            if epoch > 0:
                history.append(
                    EpochMetrics(epoch, *_means(train_sums), *_means(validation_sums))
                )
            if epoch < recipe.epochs:
                state = weighted_states.reshape(state.shape) / train_sums[0]
    finally:
        sharded_df.unpersist()
    return NetworkModel(scaler, as_layers(state[0], shapes)), history


def _evaluate_and_train_shard(
    state: np.ndarray,
    shapes: Shapes,
    recipe: NetworkConfig,
    epochs_done: int,
    steps_taken: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Evaluate the given weights on a shard and train a copy of them, keeping one Arrow batch in memory at a time.

    Yields one vector: the count, summed squared error and summed absolute error of the training rows, the same for
    the validation rows, and the trained state weighted by the number of training rows.
    """
    layers = as_layers(state[0], shapes)
    trainer = AdamTrainer(state, shapes, recipe.learning_rate, steps_taken)
    rng = np.random.default_rng([recipe.seed % 2**64, epochs_done])
    error_sums = np.zeros((2, 3))
    for batch in batches:
        values = as_matrix(batch.column(0), len(layers.w1) + 2)
        errors, val_mask = (
            layers.predict(values[:, :-2]) - values[:, -2],
            values[:, -1] > 0,
        )
        error_sums += [
            (len(err), err @ err, np.abs(err).sum())
            for err in (errors[~val_mask], errors[val_mask])
        ]
        if epochs_done < recipe.epochs:
            shuffled = rng.permutation(values[~val_mask])
            for start in range(0, len(shuffled), recipe.batch_size):
                mini_batch = shuffled[start : start + recipe.batch_size]
                trainer.step(mini_batch[:, :-2], mini_batch[:, -2])
    yield _pack(
        np.concatenate([error_sums.ravel(), trainer.state.ravel() * error_sums[0, 0]])
    )


def _tree_sum(vectors_df: DataFrame, n_vectors: int) -> np.ndarray:
    """Sum one vector per partition, using a tree reduction until few enough remain to collect on the driver."""
    while n_vectors > FAN_IN:
        n_vectors = math.ceil(n_vectors / FAN_IN)
        vectors_df = vectors_df.repartition(n_vectors).mapInArrow(
            _sum_partition, _SUMS_SCHEMA
        )
    return sum(np.frombuffer(row.sums) for row in vectors_df.collect())


def _sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors = [
        np.frombuffer(packed.as_py()) for batch in batches for packed in batch.column(0)
    ]
    if vectors:
        yield _pack(sum(vectors))


def _pack(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"sums": [vector.tobytes()]})


def _means(sums: np.ndarray) -> list[float | None]:
    count, *totals = sums.tolist()
    return [total / count if count else None for total in totals]
