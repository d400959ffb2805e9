"""Prepare examples: drop incomplete rows, select numeric features and split deterministically."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

from lanewise.functions.hashing import seeded_percentile
from lanewise.functions.numeric import is_finite
from lanewise.schema import DEFAULT_SEED

TRAIN_PERCENT = 80


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in ``columns`` (default: all columns)."""
    types = {field.name: field.dataType for field in df.schema}
    is_complete = F.lit(True)
    for name in columns or df.columns:
        is_float = isinstance(types[name], DoubleType | FloatType)
        is_complete &= is_finite(name) if is_float else F.isnotnull(name)
    return df.filter(is_complete)


def get_numeric_features(
    df: DataFrame, input_cols: Sequence[str], exclude: Sequence[str]
) -> list[str]:
    """Return the numeric and boolean ``input_cols`` that are not in ``exclude``."""
    return [
        name
        for name in input_cols
        if name not in exclude
        and isinstance(df.schema[name].dataType, NumericType | BooleanType)
    ]


def assemble_features(
    df: DataFrame, label_col: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Add an MLlib ``features`` vector of all numeric columns except the label and ``exclude``."""
    features = get_numeric_features(df, df.columns, [label_col, *exclude])
    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def is_training_row(
    key: Column | str, train_percent: int = TRAIN_PERCENT, seed: int = DEFAULT_SEED
) -> Column:
    """Flag training rows by hashing ``key``, so duplicates never leak across the split."""
    return (
        seeded_percentile(seed, F.col(key) if isinstance(key, str) else key)
        < train_percent
    )


def with_split(
    df: DataFrame,
    key: str | None = None,
    train_percent: int = TRAIN_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``), hashing all columns if ``key`` is omitted."""
    is_train = is_training_row(key or F.xxhash64(*df.columns), train_percent, seed)
    return df.withColumn("split", F.when(is_train, "train").otherwise("test"))


def train_test_split(
    df: DataFrame,
    key: str | None = None,
    train_percent: int = TRAIN_PERCENT,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return train and test DataFrames using the same assignment as ``with_split``."""
    is_train = is_training_row(key or F.xxhash64(*df.columns), train_percent, seed)
    return df.filter(is_train), df.filter(~is_train)


@dataclass(frozen=True)
class Examples:
    """Complete ``rows`` with an ``is_train`` flag, plus the feature, label and key column names."""

    rows: DataFrame
    features: Sequence[str]
    label: str
    key: str

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter("is_train")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter("not is_train")

    def table(self) -> DataFrame:
        """Return the key, ``features`` array, ``label`` and ``split`` for use in other tools."""
        return self.rows.select(
            self.key,
            F.array(*(F.col(name).cast("double") for name in self.features)).alias(
                "features"
            ),
            F.col(self.label).cast("double").alias("label"),
            F.expr("if(is_train, 'train', 'test') as split"),
        )


def prepare_examples(
    df: DataFrame, label_col: str, input_cols: Sequence[str], key: str
) -> Examples:
    """Build examples from rows with a label and all inputs, using numeric inputs as features."""
    features = get_numeric_features(df, input_cols, exclude=[label_col, key])
    if not features:
        raise ValueError(f"None of {list(input_cols)} is a numeric feature")
    complete_df = drop_incomplete(df, [*input_cols, label_col]).withColumn(
        "is_train", is_training_row(key)
    )
    return Examples(complete_df, features, label_col, key)


def predict(model: Transformer | None, df: DataFrame) -> DataFrame:
    """Add a ``predicted`` column, which is null if ``model`` is None (no training data)."""
    if model is None:
        return df.withColumn("predicted", F.lit(None).cast("double"))
    return model.transform(df)


def actual_vs_predicted(
    model: Transformer | None, examples: Examples, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the key, ``actual`` and ``predicted`` of each test row; empty if ``model`` is None."""
    actual = F.col(examples.label).cast("double").alias("actual")
    predictions = predict(model, examples.test).select(
        examples.key, *keep, actual, "predicted"
    )
    return predictions.filter(F.lit(model is not None))
