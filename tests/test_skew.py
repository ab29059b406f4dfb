"""Hot keys: one film with a third of the reviews, one director with a third of the films."""

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd

from reelstats.operators import quality, reviews
from reelstats.schemas import MOVIE_GENRES, MOVIE_REVIEWS, MOVIES


def _tables(spark):
    rng = random.Random(7)
    films = []
    for i in range(1, 301):
        director = "Hot Director" if i % 3 == 0 else f"Director {i % 40}"
        films.append((i, f"film {i}", 2000 + i % 20, director, None, None, None, None,
                      round(rng.uniform(2, 9.7), 1), 100, None, 90, None, None, None))
    tags = [(i, (i % 300) + 1, ["Drama", "Comedy", " Drama", "动作"][i % 4]) for i in range(1, 700)]
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    revs = []
    for i in range(1, 9001):
        movie = 1 if i % 3 == 0 else rng.randint(1, 320)  # 301..320 are unknown films
        score = rng.choice([2.0, 4.0, 6.0, 8.0, 10.0, 4.35, None, 11.0])
        revs.append((i, movie, f"user{i % 50}", "text", score, t0))
    return (spark.createDataFrame(films, MOVIES).repartition(6),
            spark.createDataFrame(tags, MOVIE_GENRES).repartition(5),
            spark.createDataFrame(revs, MOVIE_REVIEWS).repartition(9))


def _mean2(values):
    total = sum(Decimal(repr(v)).quantize(Decimal("0.000001")) for v in values)
    return float((total / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def test_director_review_stats_under_skew(spark):
    films, _, revs = _tables(spark)
    got = {r.director: (r.reviews, r.rated_reviews, r.avg_user_rating)
           for r in reviews.director_review_stats(films, revs).collect()}
    f, r = films.toPandas(), revs.toPandas()
    joined = r.merge(f[["movie_id", "director"]], on="movie_id")
    expect = {}
    for director, group in joined.groupby("director"):
        rated = [v for v in group.user_rating if pd.notna(v) and 0 <= v <= 10]
        expect[director] = (len(group), len(rated), _mean2(rated) if rated else None)
    assert got == expect


def test_histogram_by_genre_under_skew(spark):
    _, tags, revs = _tables(spark)
    got = {(r.genre, r.rating_bin): r["count"]
           for r in reviews.rating_dist_by_genre(tags, revs).collect()}
    t, r = tags.toPandas(), revs.toPandas()
    t["genre"] = t.genre.str.strip()
    pairs = t.drop_duplicates(["movie_id", "genre"])
    r = r[r.user_rating.notna() & r.user_rating.between(0, 10)].copy()
    r["rating_bin"] = (r.user_rating * 2).apply(int) / 2
    joined = r.merge(pairs, on="movie_id")
    expect = joined.groupby(["genre", "rating_bin"]).size().to_dict()
    assert got == {k: v for k, v in expect.items()}


def test_orphans_under_skew(spark):
    films, _, revs = _tables(spark)
    got = sorted(r.id for r in quality.orphan_rows(revs, films, "movie_reviews").collect())
    r = revs.toPandas()
    assert got == sorted(r[r.movie_id > 300].id.tolist())
