"""Networks and reviewers' habits, against dense numpy solutions."""

import numpy as np
import pandas as pd
import pytest

from reelstats.operators import audience, networks
from reelstats.sources import catalogue as cat

from .conftest import table_dir


def _dense_centrality(rows):
    """Solve the defining equations over all pairs of actors."""
    casts = {}
    for film, actor in rows:
        name = (actor or "").strip()
        if film is not None and name:
            casts.setdefault(film, set()).add(name)
    links, films = {}, {}
    for cast in casts.values():
        for a in cast:
            films[a] = films.get(a, 0) + 1
            for b in cast - {a}:
                links[a, b] = links.get((a, b), 0) + 1
    names = sorted({a for a, _ in links})
    at = {a: i for i, a in enumerate(names)}
    w = np.zeros((len(names),) * 2)
    for (a, b), n in links.items():
        w[at[a], at[b]] = n
    c = np.linalg.solve(np.eye(len(names)) - 0.85 * w / w.sum(0), np.full(len(names), 0.15 / len(names)))
    return {a: (films[a], int((w[i] > 0).sum()), c[i]) for a, i in at.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_centrality_equals_the_dense_solution(spark, data_dir, scale):
    folder = table_dir(data_dir, scale)
    credits = pd.read_parquet(f"{folder}/movie_actors.parquet")
    rows = [(None if pd.isna(m) else int(m), a) for m, a in zip(credits["movie_id"], credits["actor"], strict=True)]
    expected = _dense_centrality(rows)
    got = {r.actor: r for r in networks.actor_centrality(cat.movie_actors(spark, folder)).collect()}
    assert got.keys() == expected.keys()
    for a, (films, co_stars, c) in expected.items():
        assert (got[a].films, got[a].co_stars) == (films, co_stars) and got[a].centrality == pytest.approx(c, rel=1e-8)
    assert sum(r.centrality for r in got.values()) == pytest.approx(1)


def test_centrality_ignores_single_casts_and_repeats(spark):
    rows = [(1, 1, "a"), (2, 1, "b "), (3, 1, "　b"), (4, 2, "b"), (5, 2, "c"), (6, 3, "c"), (7, 4, "d"),
            (8, None, "a"), (9, 1, None), (10, 1, "\t")]
    schema = "id long, movie_id long, actor string"
    got = {r.actor: r for r in networks.actor_centrality(spark.createDataFrame(rows, schema)).collect()}
    assert {a: (r.films, r.co_stars) for a, r in got.items()} == {"a": (1, 1), "b": (2, 2), "c": (2, 1)}
    assert got["a"].centrality == pytest.approx(got["c"].centrality)
    assert networks.actor_centrality(spark.createDataFrame(rows[6:], schema)).count() == 0


def _valid_scores(folder):
    reviews = pd.read_parquet(f"{folder}/movie_reviews.parquet")
    films = set(pd.read_parquet(f"{folder}/movies.parquet")["movie_id"].dropna())
    named = reviews["user_name"].fillna("").str.strip() != ""
    return reviews[named & reviews["movie_id"].isin(films) & reviews["user_rating"].between(0, 10)]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_adjusted_scores_equal_dense_least_squares(spark, data_dir, scale):
    folder = table_dir(data_dir, scale)
    scores = _valid_scores(folder)
    film, films = pd.factorize(scores["movie_id"])
    user, users = pd.factorize(scores["user_name"])
    y = scores["user_rating"].to_numpy()
    size = len(films) + len(users)
    normal, right = 5 * np.eye(size), np.zeros(size)
    for f, u, v in zip(film, user + len(films), y - y.mean(), strict=True):
        normal[np.ix_([f, u], [f, u])] += 1
        right[[f, u]] += v
    offsets = np.linalg.solve(normal, right)
    got = audience.adjusted_film_scores(cat.movies(spark, folder), cat.movie_reviews(spark, folder)).toPandas()
    got = got.set_index("movie_id").loc[films.astype("int64")]
    assert np.abs(got["adjusted_score"].to_numpy() - y.mean() - offsets[: len(films)]).max() < 1e-8
    assert got["reviews"].tolist() == np.bincount(film).tolist()
    assert np.allclose(got["avg_user_rating"], np.bincount(film, y) / np.bincount(film))


def test_recommendations_fit_and_are_the_best_unseen(spark, data_dir):
    folder = table_dir(data_dir, "sf0.01")
    reviewers, films, seen = audience.taste_vectors(cat.movies(spark, folder), cat.movie_reviews(spark, folder))
    reviewers, films = reviewers.persist(), films.persist()
    got = audience.recommended_films(reviewers, films, seen).toPandas().sort_values(["user_name", "position"])
    who, what = reviewers.toPandas().set_index("user_name"), films.toPandas().set_index("movie_id")
    scores = _valid_scores(folder).astype({"movie_id": "int64"}).groupby(["user_name", "movie_id"])["user_rating"].mean()
    assert set(who.index) == set(scores.index.get_level_values(0)) and set(what.index) == set(scores.index.get_level_values(1))
    u, v = (np.stack(t["vector"]).astype(np.float64) for t in (who, what))
    product = pd.DataFrame(u @ v.T, who.index, what.index)
    errors = np.array([s - product.at[k] for k, s in scores.items()])
    assert np.sqrt((errors ** 2).mean()) <= scores.std(ddof=0) + 0.2
    groups = dict(iter(got.groupby("user_name")))
    for name, own in scores.groupby(level=0):
        x = v[what.index.get_indexer(own.index.get_level_values(1))]
        best = np.linalg.solve(x.T @ x + 0.1 * len(own) * np.eye(10), x.T @ own.to_numpy())

        def cost(w):
            return ((own.to_numpy() - x @ w) ** 2).sum() + 0.1 * len(own) * w @ w
        assert cost(u[who.index.get_loc(name)]) <= 1.01 * cost(best) + 1e-9
        left = product.loc[name].drop(own.index.get_level_values(1)).reset_index()
        left = left.sort_values([name, "movie_id"], ascending=[False, True]).head(10)
        assert groups[name]["position"].tolist() == list(range(1, len(left) + 1))
        assert np.allclose(groups[name]["predicted_score"], left[name])
        assert not set(groups[name]["movie_id"]) & set(own.index.get_level_values(1))
    reviewers.unpersist(), films.unpersist()


def test_no_scores_no_recommendations(spark):
    movies = spark.createDataFrame([(1,)], "movie_id long")
    reviews = spark.createDataFrame([(1, 1, "a", None)], "id long, movie_id long, user_name string, user_rating double")
    assert audience.recommended_films(*audience.taste_vectors(movies, reviews)).count() == 0
    assert audience.adjusted_film_scores(movies, reviews).count() == 0
