"""The search index against a word count in plain Python."""

import math
from collections import Counter

import pandas as pd
import pytest
import regex

from reelstats.operators import search
from reelstats.sources import catalogue as cat

from .conftest import table_dir

WORD = regex.compile(r"(?V1)[[\p{L}\p{Nd}]&&\p{Han}]|[[\p{L}\p{Nd}]--\p{Han}]+")


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_index_equals_a_plain_count(spark, data_dir, scale):
    folder = table_dir(data_dir, scale)
    movies, actors = (pd.read_parquet(f"{folder}/{t}.parquet") for t in ("movies", "movie_actors"))
    texts = {int(r.movie_id): [r.movie_name, r.director, r.synopsis] for r in movies.itertuples()}
    for film, actor in zip(actors["movie_id"], actors["actor"], strict=True):
        if film in texts:
            texts[int(film)].append(actor)
    counts = {f: Counter(w.lower() for t in fields if isinstance(t, str) for w in WORD.findall(t)) for f, fields in texts.items()}
    counts = {f: c for f, c in counts.items() if c}
    spread = Counter(w for c in counts.values() for w in c)
    mean = sum(c.total() for c in counts.values()) / len(counts)
    got = {(r.word, r.movie_id): r for r in search.film_search_index(cat.movies(spark, folder), cat.movie_actors(spark, folder)).collect()}
    assert got.keys() == {(w, f) for f, c in counts.items() for w in c}
    for (word, film), row in got.items():
        n, times = spread[word], counts[film][word]
        rare = math.log(1 + (len(counts) - n + 0.5) / (n + 0.5))
        length = 0.25 + 0.75 * counts[film].total() / mean
        assert row.occurrences == times and row.score == pytest.approx(rare * 2.2 * times / (times + 1.2 * length))


def test_han_characters_are_words(spark):
    movies = spark.createDataFrame([(1, "Ab霸王9c d-e", None, "")], "movie_id long, movie_name string, director string, synopsis string")
    actors = spark.createDataFrame([(1, 1, "AB"), (2, 2, "x")], "id long, movie_id long, actor string")
    got = {r.word: r.occurrences for r in search.film_words(movies, actors).collect()}
    assert got == {"ab": 2, "霸": 1, "王": 1, "9c": 1, "d": 1, "e": 1}
