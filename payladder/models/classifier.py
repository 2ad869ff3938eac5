"""Logistic regression over categorical and text features, such as 'source=REFERRAL' or the word 'renewal'.

Feature hashing maps them to a fixed number of weights, so the model size does not grow with the data,
no vocabulary is collected, and an unseen or missing value is just another feature.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from payladder.functions.expressions import Sql, literal, with_columns
from payladder.sources.scratch import cached

NUM_FEATURES = 2**15

# L2 penalty relative to the summed loss: a feature needs a few dozen rows to reach its full weight.
_REGULARIZATION = 3.0
_MAX_ITERATIONS = 25

_WORD_DELIMITER_PATTERN = literal(r'[\s,;:"]+')


def build_features(text: Sql, **values: Sql) -> Sql:
    """Return an array with one feature per distinct lowercased word of ``text`` and one per named value."""
    words = f"array_distinct(array_remove(split(lower(coalesce({text}, '')), {_WORD_DELIMITER_PATTERN}), ''))"
    categorical_features = (
        f"concat('{name}=', coalesce(CAST({value} AS STRING), ''))"
        for name, value in values.items()
    )
    return f"concat({words}, array({', '.join(categorical_features)}))"


def log2_bucket(number: Sql) -> Sql:
    """Bucket ``number`` by the floor of its base-2 logarithm. Zero and negative values give null."""
    return f"try_cast(floor(log2({number})) AS INT)"


def fit_predict_probability(
    train_df: DataFrame, predict_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Fit the boolean ``label_col`` on the ``traits`` column of ``train_df``; add ``probability_col`` to ``predict_df``.

    Training rows with a null label are excluded. If the rest do not contain both classes, no model is
    trained and every row gets the smoothed base rate.
    """
    labelled = train_df.filter(f"{label_col} IS NOT NULL").selectExpr(
        "traits", f"CAST({label_col} AS DOUBLE) AS label"
    )
    total, positives = labelled.selectExpr("count(*)", "count_if(label = 1)").first()
    if positives in (0, total):
        return with_columns(
            predict_df, **{probability_col: f"{positives + 1}D / {total + 2}"}
        )

    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    estimator = LogisticRegression(
        regParam=_REGULARIZATION / total, standardization=False, maxIter=_MAX_ITERATIONS
    )
    with cached(hashing_tf.transform(labelled).drop("traits")) as train_features:
        scored = estimator.fit(train_features).transform(
            hashing_tf.transform(predict_df)
        )
    # Partial gradients are summed in task completion order. Round to nine decimals so that reruns are reproducible.
    return scored.withColumn("_odds", vector_to_array("probability")).selectExpr(
        *predict_df.columns, f"round(_odds[1], 9) AS {probability_col}"
    )
