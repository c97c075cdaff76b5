"""Feature engineering shared by the batch models and the stream jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.customer import membership_code
from shoplens.operators.ordering import with_position
from shoplens.schema import CATEGORICAL_COLUMNS

# Numeric inputs of the preprocessing model, in vector order; the four string
# indexes follow them.
PREPROCESSING_NUMERIC = [
    "age",
    "total_spend",
    "items_purchased",
    "discount_applied",
    "average_rating",
    "days_since_last_purchase",
]
PREPROCESSING_FEATURES = PREPROCESSING_NUMERIC + [f"{c}_index" for c in CATEGORICAL_COLUMNS]

# Inputs of the customer clusters.
CLUSTER_FEATURES = ["membership_code", "total_spend", "items_purchased"]


def index_strings(
    columns: Sequence[str] = tuple(CATEGORICAL_COLUMNS),
    invalid: str = "keep",
) -> StringIndexer:
    """One multi-column indexer: ``<name>_index``, most frequent first, ties alphabetical."""
    cols = list(columns)
    return StringIndexer(
        inputCols=cols,
        outputCols=[f"{c}_index" for c in cols],
        stringOrderType="frequencyDesc",
        handleInvalid=invalid,
    )


def frequency_indexes(df: DataFrame, columns: Sequence[str] = tuple(CATEGORICAL_COLUMNS)) -> DataFrame:
    """Add ``<name>_index`` for each column: 0 for the most frequent text, ties alphabetical, null for null.

    The same numbers as those of ``index_strings``, but the texts are numbered by a
    distributed sort and joined, so columns with any number of them can be indexed.
    """
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("text")) for c in columns]))
    counts = df.select(texts.alias("value")).select("value.*").where("text is not null").groupBy("name", "text").agg(F.count("*").alias("n"))
    numbered = with_position(counts, [F.col("name").asc(), F.col("n").desc(), F.col("text").asc()])
    before = numbered.groupBy("name").agg(F.min("position").alias("first"))
    dictionary = numbered.join(before, "name").select("name", "text", (F.col("position") - F.col("first")).cast("double").alias("index"))
    for c in columns:
        own = dictionary.where(F.col("name") == c).select(F.col("text").alias(c), F.col("index").alias(f"{c}_index"))
        df = df.join(own, c, "left")
    return df


def assemble_features(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack columns into one vector, booleans as 0/1; a null is an error."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def scale_features(input_col: str = "features", output: str = "scaled_features") -> StandardScaler:
    """Divide by the sample standard deviation without centring."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=False, withStd=True)


def preprocessing_pipeline() -> Pipeline:
    """Four indexers, the ten-feature assembler and the scaler."""
    return Pipeline(
        stages=[
            index_strings(),
            assemble_features(PREPROCESSING_FEATURES, "features"),
            scale_features("features", "scaled_features"),
        ]
    )


def fit_preprocessing(train: DataFrame) -> PipelineModel:
    return preprocessing_pipeline().fit(train)


def save_pipeline(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_scales(model: PipelineModel) -> list[tuple[int, str, float]]:
    """(position, feature name, standard deviation) of the fitted scaler."""
    std = model.stages[-1].std.toArray().tolist()
    return [(i, name, float(s)) for i, (name, s) in enumerate(zip(PREPROCESSING_FEATURES, std))]


def split_side(columns: Sequence[str], seed: int = 42, train_share: float = 0.8) -> Column:
    """'train' or 'test' from a seeded hash of the row's own values.

    The side depends on nothing but the values and the seed, so it is the same
    for equal rows, across reruns and under any partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Random split by ``split_side``; the two frames are disjoint and cover the input."""
    share = weights[0] / (weights[0] + weights[1])
    tagged = df.withColumn("_split", split_side(df.columns, seed, share))
    train = tagged.filter(F.col("_split") == "train").drop("_split")
    test = tagged.filter(F.col("_split") == "test").drop("_split")
    return train, test


def cluster_inputs(df: DataFrame) -> DataFrame:
    """Rows with a known tier and finite spend and items, with ``membership_code``."""
    return df.withColumn("membership_code", membership_code()).filter(
        F.col("membership_code").isNotNull()
        & F.col("total_spend").isNotNull()
        & ~F.isnan("total_spend")
        & F.col("items_purchased").isNotNull()
    )


def with_scaled_array(
    df: DataFrame,
    columns: Sequence[str],
    raw: str = "features",
    scaled: str = "scaled",
) -> DataFrame:
    """Add ``raw`` (the values) and ``scaled`` (each divided by its sample sd, or 0
    when the sd is 0) as arrays of doubles.

    The deviations are one aggregated row joined by broadcast.
    """
    cols = list(columns)
    sds = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"_sd{i}") for i, c in enumerate(cols)])
    scaled_vals = [
        F.when(F.col(f"_sd{i}") > 0, F.col(c).cast("double") / F.col(f"_sd{i}")).otherwise(F.lit(0.0))
        for i, c in enumerate(cols)
    ]
    return (
        df.crossJoin(F.broadcast(sds))
        .withColumn(raw, F.array(*[F.col(c).cast("double") for c in cols]))
        .withColumn(scaled, F.array(*scaled_vals))
        .drop(*[f"_sd{i}" for i in range(len(cols))])
    )


def as_vector(column: str) -> Column:
    return array_to_vector(F.col(column))


def as_array(column: str) -> Column:
    return vector_to_array(F.col(column))
