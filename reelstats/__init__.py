"""reelstats: analytics for a film catalogue and its audience reviews on Spark.

Loads and validates film, cast, genre and review tables; computes rating
trends, director and genre statistics and review histograms; segments films
with k-means; predicts ratings with ridge regression; and publishes the
results as tables, text files or JSON, all as DataFrame and Spark ML jobs.
"""

__version__ = "0.1.0"
