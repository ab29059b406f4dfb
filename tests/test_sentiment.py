"""Judging unscored reviews by their words."""

import math

import pytest

from reelstats.operators import sentiment
from reelstats.sources import catalogue as cat

from .conftest import duck, table_dir

REVIEW = "id long, review_content string, user_rating double"


def _judged(reviews):
    return {r.id: r.probability for r in sentiment.unscored_review_sentiment(reviews, sentiment.word_weights(reviews)).collect()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_probabilities_equal_the_statement(spark, data_dir, scale):
    folder = table_dir(data_dir, scale)
    want = dict(duck(folder).sql(sentiment.UNSCORED_REVIEW_SENTIMENT_SQL).fetchall())
    assert want and _judged(cat.movie_reviews(spark, folder)) == pytest.approx(want, rel=1e-9)


def test_words_decide(spark):
    """The reviews are made up for the test."""
    rows = [(1, "Good good film", 8.0), (2, "bad film", 4.0), (3, "", 10.0), (4, None, 9.0), (5, "bad", 5.0), (6, "GOOD new", None),
            (7, "bad", float("nan")), (8, "12 !", None), (9, None, None), (10, "new", 11.0)]
    got = _judged(spark.createDataFrame(rows, REVIEW))
    good = math.log(3 / 6) - math.log(1 / 5)
    bad = math.log(1 / 6) - math.log(2 / 5)
    assert got == pytest.approx({i: 1 / (1 + math.exp(-math.log(2) - w)) for i, w in ((6, good), (7, bad), (10, 0.0))})


@pytest.mark.parametrize("rows", [[], [(1, "good", 9.0), (2, "good", None)], [(1, "bad", 1.0), (2, "bad", None)]])
def test_both_kinds_of_reviews_are_needed(spark, rows):
    assert _judged(spark.createDataFrame(rows, REVIEW)) == {}
