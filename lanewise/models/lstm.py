"""Distributed LSTM training on the time series of all detectors.

Training uses local SGD. A fixed number of replicas start from the same weights, each takes a
bounded number of Adam steps on its own partition, and Spark averages the results weighted by
example count. An epoch runs as many of these stages as needed to cover every example. Examples are
hash-partitioned, so the model is reproducible on any cluster and a retried task recomputes only
its own steps.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.models import lstm_kernel
from lanewise.models.sequence import VALIDATION_PERCENT, hold_out_latest
from lanewise.operators.errors import mean_squared_error
from lanewise.schema import DEFAULT_SEED
from lanewise.sources.tables import create_small_dataframe
from lanewise.sources.workspace import working_tables

logger = logging.getLogger(__name__)

# Pickle the kernel by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(lstm_kernel)

_MODEL_SCHEMA = "weights array<double>, mean double, spread double"
_HISTORY_SCHEMA = (
    "epoch int, learning_rate double, train_loss double, validation_loss double"
)


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters, including learning rate decay and early stopping.

    Both patience settings count epochs without an improvement in validation loss. Each replica runs
    as one task, so for large datasets set ``replicas`` to the number of cores in the cluster.
    """

    epochs: int = 10
    batch_size: int = 64
    learning_rate: float = 0.001
    slowdown_patience: int = 20
    slowdown_factor: float = 0.5
    min_learning_rate: float = 0.0001
    stopping_patience: int = 50
    replicas: int = 4
    steps_per_average: int = 500


@dataclass(frozen=True)
class LstmModel:
    """Network weights, plus the training ``mean`` and ``spread`` used to standardize volumes."""

    weights: np.ndarray
    mean: float
    spread: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        row = (self.weights.tolist(), self.mean, self.spread)
        create_small_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        weights, mean, stddev = spark.read.parquet(path).first()
        return cls(np.array(weights), mean, stddev)

    def scaled(self, volume: Column) -> Column:
        """Standardize a volume using the training statistics."""
        return (volume - self.mean) / self.spread

    def transform(self, windows: DataFrame) -> DataFrame:
        """Add a ``predicted`` vehicle count computed from each row's ``history``."""
        weights = self.weights

        @F.arrow_udf("double")
        def predict_udf(histories: pa.Array) -> pa.Array:
            matrix = histories.flatten().to_numpy().reshape(len(histories), -1)
            return pa.array(lstm_kernel.predict(weights, matrix))

        output = predict_udf(F.transform("history", lambda volume: self.scaled(volume)))
        return windows.withColumn("predicted", output * self.spread + self.mean)


@dataclass(frozen=True)
class _AdamState:
    """Adam state carried between stages: weights, first and second moments, and step count."""

    weights: np.ndarray
    momentum: np.ndarray
    energy: np.ndarray
    steps: float


def _train_stage(
    partitioned_df: DataFrame, state: _AdamState, lr: float, batch_size: int
) -> DataFrame:
    """Train one replica per partition and return the averaged state, one row per weight.

    In a state row, ``slot`` is the weight index and ``values`` holds the ``_AdamState`` fields
    followed by the epoch's cumulative squared error. Each replica resumes from the state rows in
    its partition, or from ``state`` if there are none. Rows with a null ``slot`` are examples,
    whose ``values`` are a scaled history followed by its label.
    """
    initial_state = (state.weights, state.momentum, state.energy, [state.steps], [0.0])
    state_cols = ("weights", "momentum", "energy", "steps")

    def train_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, state_rows = [], []
        for chunk in chunks:
            for buffer, mask in (
                (examples, chunk["slot"].is_null()),
                (state_rows, chunk["slot"].is_valid()),
            ):
                if len(rows := chunk["values"].filter(mask)):
                    buffer.append(rows.flatten().to_numpy().reshape(len(rows), -1))
        if not examples:
            return
        weights, moment1, moment2, *counters = (
            np.concatenate(state_rows).T.copy() if state_rows else initial_state
        )
        steps, prev_loss_sum = (float(counter[0]) for counter in counters)
        values, loss_sum = np.concatenate(examples), 0.0
        for batch in np.split(values, range(batch_size, len(values), batch_size)):
            loss, gradient = lstm_kernel.loss_and_gradient(
                weights, batch[:, :-1], batch[:, -1]
            )
            steps = steps + 1
            loss_sum = loss_sum + loss * len(batch)
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.999 * moment2 + 0.001 * gradient**2
            bias_corrected_lr = lr * math.sqrt(1 - 0.999**steps) / (1 - 0.9**steps)
            weights = weights - bias_corrected_lr * moment1 / (np.sqrt(moment2) + 1e-7)
        metadata = (np.arange(len(weights)), len(values), prev_loss_sum, loss_sum)
        columns = np.broadcast_arrays(*metadata, weights, moment1, moment2, steps)
        yield pa.record_batch(
            list(columns), ["slot", "n", "earlier", "loss", *state_cols]
        )

    double_fields = (f"{name} double" for name in ("earlier", "loss", *state_cols))
    weighted_means = (F.expr(f"sum(n * {name}) / sum(n)") for name in state_cols)
    return (
        partitioned_df.mapInArrow(
            train_partition, ", ".join(["slot long, n long", *double_fields])
        )
        .groupBy("slot")
        .agg(
            F.array(*weighted_means, F.expr("max(earlier) + sum(loss)")).alias("values")
        )
    )


def _train_epoch(
    stages: list[DataFrame],
    state: _AdamState,
    lr: float,
    schedule: TrainingSchedule,
    seed: int,
) -> tuple[_AdamState, float]:
    """Train for one epoch, with example order and replica assignment determined by ``seed``.

    The averaged state is passed between stages through shared storage. Only the final state is
    collected to the driver.
    """
    row_hash = F.xxhash64("id", F.lit(seed))
    avg_state = None
    replica = F.pmod(row_hash, F.lit(schedule.replicas)).cast("int")
    all_replicas = F.explode(F.sequence(F.lit(0), F.lit(schedule.replicas - 1)))
    with working_tables(stages[0].sparkSession) as materialize:
        for stage in np.random.default_rng(seed).permutation(len(stages)):
            df = stages[stage].select(
                replica, row_hash, F.lit(None).cast("long"), "values"
            )
            if avg_state is not None:
                df = df.union(
                    materialize(avg_state).select(
                        all_replicas, "slot", "slot", "values"
                    )
                )
            partitioned_df = (
                df.toDF("replica", "place", "slot", "values")
                .repartitionById(schedule.replicas, F.col("replica"))
                .sortWithinPartitions("place")
            )
            avg_state = _train_stage(
                partitioned_df.select("slot", "values"), state, lr, schedule.batch_size
            )
        final_state = avg_state.toArrow().sort_by("slot")["values"].combine_chunks()
    *vectors, steps, loss_sum = (
        final_state.flatten().to_numpy().reshape(len(final_state), -1).T.copy()
    )
    return _AdamState(*vectors, float(steps[0])), float(loss_sum[0])


def train_lstm(
    windows: DataFrame,
    schedule: TrainingSchedule = TrainingSchedule(),
    validation_percent: int = VALIDATION_PERCENT,
    seed: int = DEFAULT_SEED,
) -> tuple[LstmModel | None, DataFrame]:
    """Train an LSTM on ``forecasting.sequence_windows`` output, validating on the latest dates.

    Returns the model (None if the training set is empty) and each epoch's training and validation
    mean squared error on unscaled vehicle counts.
    """
    spark = windows.sparkSession
    split_df = hold_out_latest(windows, validation_percent)
    train_df = split_df.filter("not is_validation")
    validation_df = split_df.filter("is_validation").withColumnRenamed(
        "label", "actual"
    )
    n, mean, stddev = train_df.selectExpr(
        "count(*)", "avg(label)", "stddev_pop(label)"
    ).first()
    if n == 0:
        return None, create_small_dataframe(spark, [], _HISTORY_SCHEMA)

    model = LstmModel(lstm_kernel.initialize_weights(seed), mean, max(stddev, 1.0))
    examples_per_stage = (
        schedule.replicas * schedule.steps_per_average * schedule.batch_size
    )
    n_stages = math.ceil(n / examples_per_stage)
    values = F.transform(
        F.array_append("history", F.col("label")), lambda v: model.scaled(v)
    )
    examples = train_df.select(
        F.xxhash64(*windows.columns).alias("id"), values.alias("values")
    )
    staged = examples.withColumn("stage", F.pmod("id", F.lit(n_stages))).hint(
        "rebalance", "stage"
    )

    zeros = np.zeros_like(model.weights)
    state = _AdamState(model.weights, zeros, zeros, 0.0)
    lr = schedule.learning_rate
    history, best_loss, bad_epochs = [], math.inf, 0
    with working_tables(spark) as materialize:
        table = materialize(staged, "stage")
        stages = [table.filter(F.col("stage") == stage) for stage in range(n_stages)]
        for epoch in range(1, schedule.epochs + 1):
            state, loss_sum = _train_epoch(stages, state, lr, schedule, seed + epoch)
            model = replace(model, weights=state.weights)
            loss = model.transform(validation_df).agg(mean_squared_error()).first()[0]
            history.append((epoch, lr, loss_sum / n * model.spread**2, loss))
            logger.info(
                "Epoch %d at rate %g: training loss %.6g, validation %.6g", *history[-1]
            )

            best_loss, bad_epochs = (
                (loss, 0) if loss < best_loss else (best_loss, bad_epochs + 1)
            )
            if bad_epochs >= schedule.stopping_patience:
                break
            if bad_epochs and bad_epochs % schedule.slowdown_patience == 0:
                lr = max(lr * schedule.slowdown_factor, schedule.min_learning_rate)
    return model, create_small_dataframe(spark, history, _HISTORY_SCHEMA)
