"""Logistic regression whose fitted model is a set of plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, exp, greatest, least, lit

_MAX_SCORE = 30.0
_MAX_ITERATIONS = 2000


def fit_probabilities(
    examples: DataFrame,
    label: Column,
    feature_cols: Sequence[str],
    num_classes: int,
    reg_param: float = 1e-3,
) -> list[Column]:
    """Fit on labels from 0 to ``num_classes - 1`` and return a probability expression per class.

    The expressions apply to any DataFrame with the feature columns, which should be centred on 0.
    One all-zero example per class is added as a prior, so unseen classes have nonzero probability.
    """
    observed_df = examples.select(
        label.cast("double"), array(*feature_cols).cast("array<double>")
    )
    prior_df = examples.sparkSession.range(num_classes, numPartitions=1).select(
        col("id").cast("double"), array_repeat(lit(0.0), len(feature_cols))
    )
    train_df = observed_df.union(prior_df).toDF("label", "features")
    estimator = LogisticRegression(
        family="multinomial", regParam=reg_param, tol=1e-5, maxIter=_MAX_ITERATIONS
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the regression has not converged in {_MAX_ITERATIONS} passes"
        )

    exp_logits = []
    for intercept, weights in zip(
        model.interceptVector, model.coefficientMatrix.toArray()
    ):
        terms = [
            col(feature) * float(weight)
            for feature, weight in zip(feature_cols, weights)
        ]
        logit = sum(terms, lit(float(intercept)))
        exp_logits.append(
            exp(least(greatest(logit, lit(-_MAX_SCORE)), lit(_MAX_SCORE)))
        )
    return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]
