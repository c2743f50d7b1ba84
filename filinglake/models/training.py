"""Shared model training utilities."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIOR_WEIGHT = 0.01


def add_prior_examples(
    train_df: DataFrame, num_features: int, labels: Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column to ``features`` and ``label`` rows, and append one low-weight zero vector per label.

    This weak prior barely affects the fit, but keeps the model defined when a class is missing or the data is empty.
    """
    prior_df = train_df.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), num_features)).alias("features"),
        F.explode(F.lit(list(labels))).alias("label"),
        F.lit(PRIOR_WEIGHT).alias("weight"),
    )
    return train_df.withColumn("weight", F.lit(1.0)).unionByName(prior_df)
