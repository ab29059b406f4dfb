"""Choosing the rating regression's penalty by cross-validation.

The fits need no more than counts, sums and products of the features. One pass
takes them for each fold; the sums of all folds but one then give a fold's
model for any penalty, and its errors follow from the fold's own sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.prediction import director_index, movie_genre_join, split_column, split_hash, with_director_rank

PENALTIES = (0.03, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0)
FOLDS = 5
# Names of the constant and of the rating among the measures; features follow in order.
ONE, RATING = "1", "2"


def ridge(moments: np.ndarray, penalty: float) -> np.ndarray:
    """Intercept and weights from the sums of products of (1, rating, features).

    The penalty is divided by the ratings' deviation and weighs each feature by its
    variance; a feature that doesn't vary has no weight.
    """
    n = moments[0, 0]
    mean = moments[0] / n
    covariance = moments / n - np.outer(mean, mean)
    varies = 2 + np.flatnonzero(np.diag(covariance)[2:] > 1e-12 * np.maximum(1, np.diag(moments)[2:] / n))
    weights = np.zeros(len(moments) - 2)
    if covariance[1, 1] > 1e-12 and len(varies):
        inner = covariance[np.ix_(varies, varies)]
        inner = inner + penalty / np.sqrt(covariance[1, 1]) * np.diag(np.diag(inner))
        weights[varies - 2] = np.linalg.solve(inner, covariance[varies, 1])
    return np.append(mean[1] - weights @ mean[2:], weights)


def fold_moments(movies: DataFrame, genres: DataFrame) -> np.ndarray:
    """Each fold's sums of products of (1, rating, director index, tag counts) over the training films.

    Only products of what one film has are made, so their number grows with the
    films' tags. The sums are as many as there are pairs of tags.
    """
    joined = movie_genre_join(movies, genres)
    films = with_director_rank(joined, director_index(joined)).where(split_column() == "train")
    tags = F.transform(F.array_distinct("genres"), lambda g: F.struct(
        F.concat(F.lit("genre:"), g).alias("name"), F.size(F.filter("genres", lambda x: x == g)).cast("double").alias("value")))
    fixed = F.array(*[F.struct(F.lit(name).alias("name"), value.alias("value")) for name, value in (
        (ONE, F.lit(1.0)), (RATING, F.col("rating")), ("director_index", F.col("director_index")))])
    measures = films.select(F.pmod(split_hash(), F.lit(FOLDS)).cast("int").alias("fold"), F.concat(fixed, tags).alias("of"))
    products = F.flatten(F.transform("of", lambda a: F.transform(
        F.filter("of", lambda b: b["name"] >= a["name"]),
        lambda b: F.struct(a["name"].alias("a"), b["name"].alias("b"), (a["value"] * b["value"]).alias("product")))))
    sums = (measures.select("fold", F.explode(products).alias("p")).groupBy("fold", "p.a", "p.b")
            .agg(F.sum("p.product").alias("total")).collect())
    names = {name: i for i, name in enumerate(sorted({ONE, RATING} | {r.b for r in sums}))}
    moments = np.zeros((FOLDS, len(names), len(names)))
    for r in sums:
        moments[r.fold, names[r.a], names[r.b]] = moments[r.fold, names[r.b], names[r.a]] = r.total
    return moments


def rating_model_tuning(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """(penalty, rmse, chosen): errors on held-out folds of the training films, and the best penalty.

    Of equal errors the larger penalty is chosen. Where a fold has no films to
    learn from, rmse is null and none is chosen.
    """
    moments = fold_moments(movies, genres)
    films, errors = moments[:, 0, 0].sum(), {}
    if films and all(moments[:, 0, 0] < films):
        for penalty in PENALTIES:
            squares = 0.0
            for fold in moments:
                if fold[0, 0]:
                    model = ridge(moments.sum(0) - fold, penalty)
                    residual = np.concatenate([[-model[0], 1.0], -model[1:]])
                    squares += residual @ fold @ residual
            errors[penalty] = float(np.sqrt(max(squares, 0) / films))
    best = max((p for p in errors if errors[p] == min(errors.values())), default=None)
    return movies.sparkSession.createDataFrame([(p, errors.get(p), p == best) for p in PENALTIES],
                                               "penalty double, rmse double, chosen boolean")
