"""Probability scoring for binary outcomes using logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOLERANCE = 1e-4


def fit_and_score(
    df: DataFrame, train_df: DataFrame, label_col: str, l2_penalty: float
) -> DataFrame:
    """Fit on ``train_df`` and add the positive-class probability to ``df`` as ``score``.

    Both need a ``features`` vector column. ``train_df`` also needs the boolean ``label_col`` and a
    ``weight``, the number of samples that each row represents. ``l2_penalty`` is divided by the
    total weight, so regularisation matters for rare values and weakens as the data grows. Unless
    the training data contains both classes, every row gets the same Laplace-smoothed rate.
    """
    num_samples, num_positives = train_df.agg(
        F.sum("weight"), F.sum(F.when(F.col(label_col), F.col("weight")))
    ).first()
    num_samples = num_samples or 0
    num_positives = num_positives or 0
    if num_positives in (0, num_samples):
        return df.withColumn("score", F.lit((num_positives + 1) / (num_samples + 2)))

    regression = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / num_samples,
        standardization=False,
        tol=_TOLERANCE,
    )
    model = regression.fit(
        train_df.withColumn("label", F.col(label_col).cast("double"))
    )
    score = vector_to_array("probability")[1]
    return model.transform(df).select(*df.columns, score.alias("score"))
