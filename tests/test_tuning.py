"""Penalty tuning and predictions for unrated films, against separate closed-form fits."""

import numpy as np
import pytest

from reelstats.operators import prediction, tuning
from reelstats.schemas import MOVIES
from reelstats.sources import catalogue as cat

from .conftest import table_dir
from .test_models import _ridge


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_errors_equal_those_of_separate_fits(spark, data_dir, scale):
    folder = table_dir(data_dir, scale)
    movies, genres = cat.movies(spark, folder), cat.movie_genres(spark, folder)
    joined = prediction.movie_genre_join(movies, genres)
    films = prediction.with_director_rank(joined, prediction.director_index(joined)).toPandas()
    hashes = (films["movie_id"].map(int) + 42) * 2654435761 % 2 ** 32
    films, hashes = films[hashes < 3435973837], hashes[hashes < 3435973837]
    names = sorted({g for tags in films["genres"] for g in tags})
    x = np.array([[d, *(list(tags).count(n) for n in names)]
                  for d, tags in zip(films["director_index"], films["genres"], strict=True)], float)
    y, fold = films["rating"].to_numpy(), hashes.to_numpy() % 5
    got = {r.penalty: r for r in tuning.rating_model_tuning(movies, genres).collect()}
    assert sorted(got) == [0.03, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0]
    for penalty, row in got.items():
        squares = 0
        for k in range(5):
            w, b = _ridge(x[fold != k], y[fold != k], penalty)
            squares += ((y[fold == k] - x[fold == k] @ w - b) ** 2).sum()
        assert row.rmse == pytest.approx(np.sqrt(squares / len(y)), rel=1e-9)
    assert [p for p, r in got.items() if r.chosen] == [max(got, key=lambda p: (-got[p].rmse, p))]


def _film(key, director, rating):
    return (key, "m", 2000, director, None, None, None, None, rating, 5, None, None, None, None, None)


def test_no_films_to_tune_on(spark):
    genres = spark.createDataFrame([(1, 1, "g")], "id long, movie_id long, genre string")
    for rows in ([], [_film(1, "d", 7.0)]):
        got = tuning.rating_model_tuning(spark.createDataFrame(rows, MOVIES), genres).collect()
        assert len(got) == 7 and all(r.rmse is None and not r.chosen for r in got)


def test_unrated_films_get_predictions(spark):
    rated = [_film(i, "d" if i % 3 else "e", 5.0 + i % 4) for i in range(1, 60)]
    odd = [_film(100, "d", None), _film(101, "new", float("nan")), _film(102, "e", 11.0), _film(103, "", None),
           _film(104, None, None), _film(105, "d", None), _film(106, " d", -1.0)]
    tags = [(i, i, "even" if i % 2 == 0 else "uneven") for i in range(1, 60)]
    tags += [(200 + i, i, "even") for i in (100, 101, 102, 103, 104)] + [(300, 106, "unseen"), (301, 106, None)]
    movies = spark.createDataFrame(rated + odd, MOVIES)
    genres = spark.createDataFrame(tags, "id long, movie_id long, genre string")
    model = prediction.RatingModel(movies, genres)
    weights = {r.feature: r.coefficient for r in model.coefficients().collect()}
    got = {r.movie_id: r for r in prediction.unrated_film_predictions(model, movies, genres).collect()}
    model.release()
    expected = {100: (True, 0, 1), 101: (False, 2, 1), 102: (True, 1, 1), 106: (False, 2, 0)}
    assert got.keys() == expected.keys()
    for film, (known, index, even) in expected.items():
        value = weights["intercept"] + index * weights["director_index"] + even * weights["genre:even"]
        assert got[film].known_director == known and abs(got[film].predicted_rating - value) <= 0.05 + 1e-6
        assert round(got[film].predicted_rating, 1) == got[film].predicted_rating
