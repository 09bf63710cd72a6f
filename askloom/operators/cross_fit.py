"""Cross-fitting: train a classifier so that every row gets an out-of-fold prediction."""

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.functions.hashing import DEFAULT_SEED, uniform_hash
from askloom.models.learned import Logistic
from askloom.session import materialize

NUM_FOLDS = 3
MAX_ITERATIONS = 30
REGULARIZATION = 1e-3


def _fit_logistic(labelled: DataFrame) -> Logistic:
    """Fit a logistic regression, falling back to the smoothed base rate if either class is missing."""
    n_true, n_false = labelled.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    if not (n_true and n_false):
        return Logistic(math.log((n_true + 1) / (n_false + 1)))
    train_df = labelled.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    return Logistic.of(
        LogisticRegression(
            maxIter=MAX_ITERATIONS, regParam=REGULARIZATION, tol=1e-4
        ).fit(train_df)
    )


def cross_fit(
    df: DataFrame, group: str, num_folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, Logistic]:
    """Add ``chance``, the out-of-fold probability that ``label`` is true given ``features``.

    Rows with the same ``group`` value share a fold, and each fold is scored by a model trained on the others.
    Rows with a null label are scored but excluded from training. Also return a model fitted on all labelled rows.
    """
    df = materialize(
        df.withColumn(
            "fold", F.floor(uniform_hash(seed, group) * num_folds).cast("int")
        )
    )
    labelled = df.dropna(subset="label")
    with ThreadPoolExecutor(num_folds + 1) as pool:
        *fold_models, full_model = pool.map(
            _fit_logistic,
            [
                *(labelled.filter(F.col("fold") != fold) for fold in range(num_folds)),
                labelled,
            ],
        )
    probabilities = F.array(*[model.chance(F.col("features")) for model in fold_models])
    return (
        df.withColumn("chance", probabilities[F.col("fold")]).drop("fold", "features"),
        full_model,
    )
