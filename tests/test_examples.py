"""Small hand-built tables with the dirty rows each job must handle."""

import datetime as dt


from reelstats.operators import dump_reports, prediction, quality, reports, reviews
from reelstats.schemas import MOVIE_GENRES, MOVIE_REVIEWS, MOVIES
from reelstats.sources import dump


def _movie(i, year, director, rating, votes, name="m"):
    return (i, name, year, director, "w", "CN", "zh", dt.date(2001, 1, 1), rating, votes,
            "s", 90, "i", "d", "v")


def movies_df(spark):
    rows = [
        _movie(1, 2001, "Ann", 7.0, 100), _movie(2, 2001, "Ann", 7.0, 200),
        _movie(3, 2001, " Ann\t", 7.0, None), _movie(4, 2001, "Ann　", 7.5, 400),
        _movie(5, 2002, "林一 / Bo", 9.0, 500), _movie(6, 2002, "  ", 6.0, 600),
        _movie(7, None, "Bo", 8.0, 700), _movie(8, 2003, "Bo", 11.0, 800),
        _movie(9, 2004, "Cy", float("nan"), 900), _movie(10, 2004, "Cy", float("inf"), 1000),
        _movie(11, 2005, None, None, 1100), _movie(12, 2005, "Di", 0.0, 5),
    ]
    return spark.createDataFrame(rows, MOVIES)


def test_yearly_rating_ties_and_dirty_rows(spark):
    got = {r.year: r.avg_rating for r in reports.yearly_rating(movies_df(spark)).collect()}
    # 2001 averages to the tie 7.125, rounded half-to-even; 11.0 has no range check.
    assert got == {2001: 7.12, 2002: 7.5, 2003: 11.0, 2005: 0.0}


def test_director_stats_trims_and_keeps_codirectors(spark):
    got = {r.director: (r.movie_count, r.avg_rating)
           for r in reports.director_stats(movies_df(spark)).collect()}
    assert got == {"Ann": (4, 7.12), "林一 / Bo": (1, 9.0), "Bo": (2, 9.5), "Di": (1, 0.0)}


def test_validation_report_counts_each_check(spark):
    got = {r.check_name: r.failing_rows
           for r in quality.movie_validation_report(movies_df(spark)).collect()}
    assert got == {"rating_null": 1, "rating_not_finite": 2, "rating_out_of_range": 1,
                   "rating_count_null": 1, "year_null": 1, "director_blank": 2}


def genres_df(spark):
    rows = [(1, 1, "Drama"), (2, 1, "Comedy"), (3, 2, " Drama"), (4, 2, "Drama"),
            (5, 3, ""), (6, 4, None), (7, 5, "武侠"), (8, 99, "Comedy"), (9, None, "Drama"),
            (10, 1, "drama")]
    return spark.createDataFrame(rows, MOVIE_GENRES)


def test_genre_count_and_share(spark):
    counts = reports.genre_count(genres_df(spark))
    got = {r.genre: (r["count"], r.percent) for r in reports.genre_share(counts).collect()}
    assert got == {"Drama": (4, 50.0), "Comedy": (2, 25.0), "武侠": (1, 12.5),
                   "drama": (1, 12.5)}


def test_genre_lists_keep_raw_tags(spark):
    got = {r.movie_id: r.genres for r in prediction.genres_per_movie(genres_df(spark)).collect()}
    assert got == {1: ["Comedy", "Drama", "drama"], 2: [" Drama", "Drama"], 3: [], 4: [],
                   5: ["武侠"], 99: ["Comedy"]}
    joined = {r.movie_id for r in prediction.movie_genre_join(movies_df(spark),
                                                              genres_df(spark)).collect()}
    # Film 6 has a blank (not empty) director and no tags; 3 has an empty list but stays.
    assert joined == {1, 2, 3, 4, 5}


def test_duplicates_and_orphans(spark):
    tags = quality.duplicate_genre_tags(genres_df(spark)).collect()
    assert {(r.movie_id, r.genre, r.tag_rows) for r in tags} == {(2, "Drama", 2)}
    orphans = quality.orphan_rows(genres_df(spark), movies_df(spark), "movie_genres").collect()
    assert [(r.id, r.movie_id) for r in orphans] == [(8, 99)]


def reviews_df(spark):
    t = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 1, "u1", "ok", 0.0, t), (2, 1, "u2", "ok", 4.3, t), (3, 1, "u3", "ok", 4.5, t),
            (4, 2, "u4", "ok", 4.99, t), (5, 2, "u5", "ok", 10.0, t), (6, 2, "u6", "ok", 10.1, t),
            (7, 3, "u7", "ok", -0.5, t), (8, 3, "u8", "ok", None, t),
            (9, 3, "u9", "ok", float("nan"), None), (10, 1, "u2", "ok", 4.3, t),
            (11, 77, "u1", None, 4.5, t), (12, None, None, None, float("nan"), None),
            (13, None, None, None, float("nan"), None)]
    return spark.createDataFrame(rows, MOVIE_REVIEWS)


def test_rating_histogram(spark):
    got = {r.rating_bin: r["count"] for r in reports.user_rating_dist(reviews_df(spark)).collect()}
    assert got == {0.0: 1, 4.0: 2, 4.5: 3, 10.0: 1}


def test_review_copies_and_quarantine(spark):
    copies = {(r.keep_id, r.copies) for r in quality.duplicate_reviews(reviews_df(spark)).collect()}
    assert copies == {(2, 2), (12, 2)}
    verdicts = {r.id: r.reason
                for r in quality.quarantine_reviews(movies_df(spark), reviews_df(spark)).collect()}
    assert verdicts[1] is None and verdicts[6] == "rating_invalid"
    assert verdicts[8] == "rating_missing" and verdicts[9] == "rating_invalid"
    assert verdicts[11] == "movie_missing" and verdicts[12] == "movie_missing"


def test_review_stats_per_film(spark):
    got = {r.movie_id: (r.reviews, r.rated_reviews, r.avg_user_rating)
           for r in reviews.movie_review_stats(movies_df(spark), reviews_df(spark)).collect()}
    assert got == {1: (4, 4, 3.28), 2: (3, 2, 7.5), 3: (3, 0, None)}


def _dump(spark, rows):
    return spark.createDataFrame([(i, f, line) for i, (f, line) in enumerate(rows)],
                                 "line_id long, file string, line string")


def test_dump_jobs_use_fields_as_they_fall(spark):
    lines = _dump(spark, [
        ("movies/part-m-00000", "movie_id,movie_name,year,director,a,b,c,d,rating,e,f,g,h,i,j"),
        ("movies/part-m-00000", "1,Alpha,2001,Ann,w,CN,zh,2001-01-01,7.0,100,s,90,i,d,v"),
        ("movies/part-m-00000", "2,Beta,2001,Ann,w,CN,zh,2001-02-01,7.0,200,s,90,i,d,v"),
        ("movies/part-m-00000", "3,Gamma,2001,Ann,w,CN,zh,2001-03-01,7.0,,s,90,i,d,v"),
        ("movies/part-m-00000", "4,Delta,2001,Ann,w,CN,zh,2001-04-01,7.5,400,s,90,i,d"),
        ("movies/part-m-00000", "5,Epsilon,2002,林一 / Bo,w,CN,zh,2002-01-01,9.0,500,one,two,90,i,d,v"),
        ("movies/part-m-00000", "6,Zeta,2002,,w,CN,zh,2002-02-01,6.0,600,s,90,i,d,v"),
        ("movies/part-m-00000", "7,Eta,,Bo,w,CN,zh,,8.0,700,s,90,i,d,v"),
        ("movies/part-m-00000", "8,Theta,2003,Bo,w,CN,zh,2003-01-01,11.0,800,s,90,i,d,v"),
        ("movies/part-m-00000", "9,Iota,2004,Cy,w,CN,zh,2004-01-01,null,900,s,90,i,d,v"),
        ("movies/part-m-00000", "10,Kappa, Part 2,2004,Cy,w,CN,zh,2004-02-01,5.0,1000,s,90,i,d,v"),
        ("movies/part-m-00000", "11,Lambda,2005,Di,w,CN,zh,2005-01-01,4.0,1100\r"),
        ("other/part-m-00000", "1,2,3"),
    ])
    years = {r.year: r.avg_rating for r in dump_reports.text_yearly_rating(lines).collect()}
    assert years == {2001: 7.12, 2002: 7.5, 2003: 11.0}
    directors = {r.director: (r.movie_count, r.avg_rating)
                 for r in dump_reports.text_director_stats(lines).collect()}
    assert directors == {"Ann": (4, 7.12), "Bo": (2, 9.5), "林一 / Bo": (1, 9.0)}
    rejects = {r.line_id: r.reason for r in dump.dump_line_rejects(lines).collect()}
    assert rejects == {0: "header", 11: "too_few_fields"}
    snap = {r.line_id: r for r in dump.scan_movie_snapshot(lines).collect()}
    assert snap[11].rating == 4.0 and snap[11].synopsis is None and snap[11].rating_count == 1100
    assert snap[9].rating is None and snap[3].rating_count is None
    assert snap[10].movie_name == "Kappa" and snap[10].year is None


def test_dump_histogram_and_genres(spark):
    lines = _dump(spark, [
        ("movie_genres/part-m-00000", "id,movie_id,genre"),
        ("movie_genres/part-m-00000", "1,1,Drama"), ("movie_genres/part-m-00000", "3,2, Drama"),
        ("movie_genres/part-m-00000", "5,3,"), ("movie_genres/part-m-00000", "6,4"),
        ("movie_genres/part-m-00000", "7,5,null"),
        ("movie_reviews/part-m-00000", "id,movie_id,user_name,review_content,user_rating"),
        ("movie_reviews/part-m-00000", "1,1,u1,ok,0"), ("movie_reviews/part-m-00000", "2,1,u2,ok,4.3"),
        ("movie_reviews/part-m-00000", "10,4,u10,good, really,8"),
        ("movie_reviews/part-m-00000", "11,4,u11,parts 1,2,9"),
        ("movie_reviews/part-m-00000", "12,4,u12,x,inf"),
        ("movie_reviews/part-m-00000", "13,4,u13,x,10.0"),
    ])
    assert {(r.genre, r["count"]) for r in dump_reports.text_genre_count(lines).collect()} == {
        ("Drama", 2)}
    got = {r.rating_bin: r["count"] for r in dump_reports.text_user_rating_dist(lines).collect()}
    assert got == {0.0: 1, 4.0: 1, 2.0: 1, 10.0: 1}


def test_top_k_ties_break_by_name(spark):
    stats = spark.createDataFrame([(f"D{i:02d}", 5 if i % 2 else 3, 7.0) for i in range(30)],
                                  "director string, movie_count long, avg_rating double")
    top = reports.top_directors(stats).orderBy("position").collect()
    assert [r.director for r in top] == [f"D{i:02d}" for i in range(1, 20, 2)]
    ranked = reports.directors_ranked(stats.repartition(7)).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, 31))
    assert ranked[15].director == "D00"


def test_genre_features_count_repeats(spark):
    feats = {(r.movie_id, r.genre): r.term_count
             for r in prediction.genre_features(movies_df(spark), genres_df(spark)).collect()}
    assert feats == {(1, "Drama"): 1, (1, "Comedy"): 1, (1, "drama"): 1, (2, " Drama"): 1,
                     (2, "Drama"): 1, (5, "武侠"): 1}
