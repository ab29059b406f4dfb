"""Merging films that are listed more than once."""

import random

import pytest

from reelstats.operators import copies
from reelstats.sources import catalogue as cat

from .conftest import assert_same_rows, duck, table_dir

FILM = "movie_id long, movie_name string, year int, director string, rating_count int"


def _kept(films):
    return {r.movie_id: r.kept_id for r in copies.kept_films(films).collect()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_kept_films_equal_the_statement(spark, data_dir, scale):
    folder = table_dir(data_dir, scale)
    assert_same_rows(copies.kept_films(cat.movies(spark, folder)), duck(folder).sql(copies.KEPT_FILMS_SQL).df())


def test_titles_directors_and_years_decide(spark):
    rows = [(1, "Up", 2009, "A / B", 5), (2, "　uP\t", 2010, "b", 9), (3, "Up", 2011, "B/C", 9), (4, "Up", 2013, "B", 1),
            (5, "Up", None, "B", 1), (6, "Up", 2012, "c", None), (7, "", 2009, "B", 1), (8, " ", 2009, "B", 1),
            (9, None, 2009, "B", 1), (10, "Down", 2009, "/", 1), (11, "Down", 2009, "", 1), (12, "Up", 2011, "b/B", 9)]
    assert _kept(spark.createDataFrame(rows, FILM)) == {i: 2 if i in (1, 2, 3, 6, 12) else i for i in range(1, 13)}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("ab"), rng.randint(1990, 2020), "/".join(rng.choices("pqrstuvw", k=rng.randint(1, 2))), rng.randint(0, 5))
            for i in range(120)]
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if a[1] == b[1] and abs(a[2] - b[2]) <= 1 and set(a[3].split("/")) & set(b[3].split("/")):
                    group[a[0]] = group[b[0]] = min(group[a[0]], group[b[0]])
    best = {g: min((-r[4], r[0]) for r in rows if group[r[0]] == g)[1] for g in set(group.values())}
    assert 2 < len(best) < 100
    assert _kept(spark.createDataFrame(rows, FILM)) == {i: best[g] for i, g in group.items()}


def test_long_chains_of_copies(spark):
    ids = list(range(1, 41))
    random.Random(1).shuffle(ids)
    rows = [(i, "x", 2000, f"{k}/{k + 1}", None) for k, i in enumerate(ids)]
    assert set(_kept(spark.createDataFrame(rows, FILM)).values()) == {1}


def test_merged_tables_have_no_copies_left(spark):
    movies = spark.createDataFrame([(1, "a", 2000, "d", 1), (2, "A", 2001, "D", 2), (3, "b", 2000, "d", 1)], FILM)
    cast = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, None), (5, 99)], "id long, movie_id long")
    merged = copies.merged_tables(copies.kept_films(movies), movies, {"movie_actors": cast})
    assert {r.movie_id for r in merged["movies"].collect()} == {2, 3} and merged["movies"].columns == movies.columns
    assert {tuple(r) for r in merged["movie_actors"].collect()} == {(1, 2), (2, 2), (3, 3), (4, None), (5, 99)}
    assert _kept(merged["movies"]) == {2: 2, 3: 3}


def test_no_films(spark):
    assert _kept(spark.createDataFrame([], FILM)) == {}
