"""Laws the results must keep on the sf0.01 tables."""

from pyspark.sql import functions as F

from reelstats.functions import in_rating_range, trimmed_or_null
from reelstats.operators import prediction, reports
from reelstats.sources import catalogue as cat

from .conftest import table_dir


def test_counts_sum_to_their_inputs(spark, data_dir):
    folder = table_dir(data_dir, "sf0.01")
    reviews, genres = cat.movie_reviews(spark, folder), cat.movie_genres(spark, folder)
    dist = reports.user_rating_dist(reviews)
    assert dist.agg(F.sum("count")).first()[0] == reviews.where(in_rating_range("user_rating")).count()
    assert dist.count() <= 21
    counts = reports.genre_count(genres)
    assert counts.agg(F.sum("count")).first()[0] == \
        genres.where(trimmed_or_null("genre").isNotNull()).count()
    shares = reports.genre_share(counts).collect()
    assert abs(sum(r.percent for r in shares) - 100) <= 0.01 * len(shares)


def test_split_covers_films_once(spark, data_dir):
    folder = table_dir(data_dir, "sf0.01")
    joined = prediction.movie_genre_join(cat.movies(spark, folder), cat.movie_genres(spark, folder))
    split = prediction.train_test_split(joined)
    assert split.count() == joined.count() == split.select("movie_id").distinct().count()
    share = split.where("split = 'train'").count() / split.count()
    assert 0.7 < share < 0.9


def test_yearly_genre_shares_sum_to_100(spark, data_dir):
    from reelstats.operators import reviews
    folder = table_dir(data_dir, "sf0.01")
    shares = reviews.genre_share_by_year(cat.movies(spark, folder), cat.movie_genres(spark, folder))
    per_year = shares.groupBy("year").agg(F.sum("percent").alias("p"), F.count(F.lit(1)).alias("n"))
    for row in per_year.collect():
        assert abs(row.p - 100) <= 0.01 * row.n


def test_rating_spread_matches_statistics(spark, data_dir):
    import statistics

    from reelstats.functions import trimmed_or_null as trim
    from reelstats.operators import reviews
    folder = table_dir(data_dir, "sf0.1")
    movies = cat.movies(spark, folder)
    got = {r.director: r for r in reviews.director_rating_spread(movies).collect()}
    rows = (movies.select(trim("director").alias("d"), "rating")
            .where(F.col("d").isNotNull() & in_rating_range("rating")).collect())
    by_director = {}
    for r in rows:
        by_director.setdefault(r.d, []).append(r.rating)
    expect = {d: v for d, v in by_director.items() if len(v) >= 5}
    assert got.keys() == expect.keys()
    for d, values in expect.items():
        assert got[d].films == len(values) and got[d].min_rating == min(values)
        assert abs(got[d].sd_rating - statistics.stdev(values)) <= 0.00005 + 1e-12
