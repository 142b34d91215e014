"""Logistic regression that handles degenerate training sets and clips predicted probabilities."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

_PROBABILITY_EPSILON = 1e-9


def fit_logistic(
    examples: DataFrame,
    encoder: Transformer,
    l2_penalty: float = 5.0,
    max_iter: int = 25,
) -> PipelineModel:
    """Fit on rows with ``label`` and ``weight``; ``encoder`` builds ``features`` from other columns.

    ``l2_penalty`` is the precision of a Gaussian prior on each coefficient. It shrinks rare
    categories towards the mean and has less effect as the data grows. A pseudo-count of 0.5 is
    added per class, so that a period with no traffic or no positive labels still yields a model.
    ``examples`` is read more than once and should be materialized.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(0.5).alias("weight")
    )
    train_df = examples.unionByName(prior, allowMissingColumns=True).fillna(0)
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=l2_penalty / train_df.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=max_iter,
        tol=1e-4,
    )
    return Pipeline(stages=[encoder, regression]).fit(train_df)


def with_probability(df: DataFrame, model_path: str) -> DataFrame:
    """Score with a saved model, adding a ``probability`` strictly between 0 and 1."""
    probability = vector_to_array("probability")[1]
    clipped = greatest(
        least(probability, lit(1 - _PROBABILITY_EPSILON)), lit(_PROBABILITY_EPSILON)
    )
    predictions = PipelineModel.load(model_path).transform(df)
    return predictions.select(*df.columns, clipped.alias("probability"))
