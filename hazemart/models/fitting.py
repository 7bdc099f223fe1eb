"""Shared helpers for the supervised models: train/test split and linear least squares."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.values import is_finite

# Days of the month up to and including this one are used for training, the rest for testing.
LAST_TRAINING_DAY = 24


def fold(label: Column | str, date: Column | str = "obs_date") -> Column:
    """Assign ``train`` or ``test`` by day of month, or ``unlabelled`` if the label is null."""
    is_train = F.dayofmonth(date) <= LAST_TRAINING_DAY
    return (
        F.when(F.isnull(label), "unlabelled").when(is_train, "train").otherwise("test")
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], target: Column, weight: Column
) -> Column:
    """Fit ``target`` to ``features`` on ``df`` by weighted least squares and return the prediction expression.

    The expression can be applied to any DataFrame with the same features. One aggregation finds each term's maximum
    absolute value, and a second builds the normal equations from the max-abs scaled terms to avoid overflow. The
    minimum-norm solution handles collinear features and is zero for empty input. Only rows with a non-finite term
    are excluded from the fit.
    """
    term_cols = [f"term_{index}" for index in range(len(features) + 1)]
    terms_df = df.select([term * F.sqrt(weight) for term in (*features, target)]).toDF(
        *term_cols
    )
    terms_df = terms_df.filter(is_finite(F.greatest(*map(F.abs, term_cols))))
    scales = np.array(
        [
            scale or 1.0
            for scale in terms_df.agg(
                *[F.max(F.abs(name)) for name in term_cols]
            ).first()
        ]
    )
    scaled_terms = [
        F.col(name) / float(scale) for name, scale in zip(term_cols, scales)
    ]
    sums = terms_df.agg(
        *[F.sum(a * b) for a in scaled_terms[:-1] for b in scaled_terms]
    ).first()
    equations = np.array([total or 0.0 for total in sums]).reshape(len(features), -1)
    coefficients = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)[
        0
    ] * (scales[-1] / scales[:-1])
    return reduce(
        lambda a, b: a + b,
        [float(c) * feature for c, feature in zip(coefficients, features)],
    )
