"""The nightly refresh and the exports of the six result tables.

``refresh_all`` recomputes the six results from the whole catalogue,
saves the clustering and regression models, writes every table to a new
version, rejects any table with a NULL or repeated key, and only then makes
all of them current in one write (see ``sinks.publish``). A run
that stops part way leaves the previous tables current; running it again
publishes a complete new set.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import shared_dir, subdir
from reelstats.operators import prediction, reports, segmentation
from reelstats.schemas import CATALOGUE, CATALOGUE_KEYS, RESULTS, conform
from reelstats.sinks.publish import (make_current, publish_outputs, publish_tables,
                                     write_outputs)
from reelstats.sinks.text import json_records, tsv_lines, write_lines
from reelstats.sources import catalogue as cat

# CSV dialect of the exports: double quotes (doubled inside), spaces kept,
# NULL written as \N behind a space, which no trimmed name can equal.
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": " \\N",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# The four aggregate results rendered as text lines and JSON records.
AGGREGATE_RESULTS = ["yearly_rating", "director_stats", "genre_count", "user_rating_dist"]


def aggregate_results(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four aggregate results, bound to their published schemas."""
    movies = cat.movies(spark, root)
    frames = {
        "yearly_rating": reports.yearly_rating(movies),
        "director_stats": reports.director_stats(movies),
        "genre_count": reports.genre_count(cat.movie_genres(spark, root)),
        "user_rating_dist": reports.user_rating_dist(cat.movie_reviews(spark, root)),
    }
    return {name: conform(df, RESULTS[name][0]) for name, df in frames.items()}


def all_results(spark: SparkSession, root: str, save_models: bool = True
                ) -> tuple[dict[str, DataFrame], DataFrame, DataFrame, dict[str, str]]:
    """The six results, the regression's training metrics and coefficients, and saved models.

    With ``save_models`` the clustering, feature and regression models are
    written below the shared folder. The last value maps their names to their
    folders, for ``make_current`` once the tables have been accepted.
    """
    shared_dir(spark)
    saved: dict[str, str] = {}
    results = aggregate_results(spark, root)
    movies, genres = cat.movies(spark, root), cat.movie_genres(spark, root)
    # The two models are independent: fit them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        clustering = pool.submit(segmentation.cluster_movies, movies)
        regression = pool.submit(prediction.RatingModel, movies, genres)
        clusters, cluster_model, centres = clustering.result()
        model = regression.result()
    if save_models:
        writers = {"rating_prediction": lambda path: prediction.save_models(model, path)}
        if cluster_model is not None:
            writers["movie_clusters"] = lambda path: segmentation.save_segments(
                cluster_model, clusters, centres, path)
        saved = write_outputs(writers, subdir(spark, "models"))
    results["movie_clusters"] = conform(clusters, RESULTS["movie_clusters"][0])
    results["rating_predictions"] = conform(model.predictions(), RESULTS["rating_predictions"][0]).checkpoint()
    metrics, coefficients = model.metrics(), model.coefficients()
    model.release()
    return results, metrics, coefficients, saved


def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """Recompute and publish the six results together; rows published per table.

    The regression's training metrics and coefficients are published with
    them, so a later run can report how the model moved.
    """
    results, metrics, coefficients, models = all_results(spark, root)
    tables = dict(results, model_metrics=metrics, model_coefficients=coefficients)
    keys = {name: RESULTS[name][1] for name in results}
    keys["model_metrics"] = ["metric"]
    keys["model_coefficients"] = ["feature"]
    counts = publish_tables(spark, tables, keys)
    make_current(spark, subdir(spark, "models"), models)
    rows = [(name, counts[name]) for name in results]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def export_results_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the six results as CSV folders and report the rows read back.

    Text is quoted where needed (doubled quotes inside), so a read with the
    result's schema returns the same rows; a second run replaces the files.
    """
    results = all_results(spark, root, save_models=False)[0]

    def writer(df: DataFrame):
        return lambda path: (df.write.mode("errorifexists")
                             .options(**CSV_OPTIONS)
                             .csv(path))

    paths = publish_outputs(spark, {name: writer(df) for name, df in results.items()},
                            subdir(spark, "exports", "csv"))
    rows = [(name, read_csv_result(spark, name, path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def read_csv_result(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read an exported result back with its typed schema."""
    return (spark.read.schema(RESULTS[name][0])
            .options(multiLine=True, **CSV_OPTIONS)
            .csv(path))


def formatted_result_lines(spark: SparkSession, root: str) -> DataFrame:
    """The four aggregates as tab-separated text lines; each written as files."""
    folder = subdir(spark, "exports", "tsv")
    # Computed once, for the files and for the caller.
    lines = {name: tsv_lines(df).checkpoint() for name, df in aggregate_results(spark, root).items()}
    publish_outputs(spark, {name: _line_writer(df) for name, df in lines.items()}, folder)
    return reduce(DataFrame.unionByName,
                  [df.select(F.lit(name).alias("table_name"), "line") for name, df in lines.items()])


def _line_writer(lines: DataFrame):
    return lambda path: write_lines(lines, path)


def results_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the four aggregates as a JSON object keyed by column."""
    parts = [df.select(F.lit(name).alias("table_name"), json_records(df).alias("json"))
             for name, df in aggregate_results(spark, root).items()]
    return reduce(DataFrame.unionByName, parts)


def plain_double(c: F.Column) -> F.Column:
    """A finite double as plain decimal text with at least one fractional digit.

    Spark renders large and tiny doubles in scientific notation ('1.0E7');
    there the decimal point is moved in the text itself, so no digit is lost.
    """
    text = c.cast("string")
    sign, whole, rest, power = (F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i) for i in range(1, 5))
    rest = F.when(rest == "0", "").otherwise(rest)
    places = F.when(power != "", power).otherwise("0").cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -places - 1), whole, rest)
    after = F.substring(rest, places + 1, F.length(rest))
    large = F.concat(sign, whole, F.rpad(rest, places, "0"), F.lit("."), F.when(after == "", "0").otherwise(after))
    return F.when(~text.contains("E"), text).when(places < 0, small).otherwise(large)


def snapshot_field(df: DataFrame, column: str) -> F.Column:
    """One column as dump text: 'null' for NULL, ISO dates, '7.0' style doubles."""
    c = F.col(column)
    dtype = df.schema[column].dataType.simpleString()
    if dtype == "double":
        text = (F.when(F.isnan(c), "NaN").when(c == float("inf"), "Infinity")
                .when(c == float("-inf"), "-Infinity").otherwise(plain_double(c)))
    elif dtype == "date":
        text = F.date_format(c, "yyyy-MM-dd")
    elif dtype == "timestamp":
        text = F.to_utc_timestamp(c, F.current_timezone()).cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def snapshot_lines(df: DataFrame, table: str) -> DataFrame:
    """Rows as headerless, unquoted comma-joined lines keyed by the row key."""
    return df.select(F.lit(table).alias("table_name"),
                     F.col(CATALOGUE_KEYS[table]).alias("row_key"),
                     F.concat_ws(",", *[snapshot_field(df, c) for c in df.columns]).alias("line"))


def export_catalogue_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the four catalogue tables as the text snapshot; return its lines."""
    lines = {table: snapshot_lines(cat.read_table(spark, root, table), table)
             for table in CATALOGUE}
    publish_outputs(spark, {table: _line_writer(df) for table, df in lines.items()},
                    subdir(spark, "exports", "snapshot"))
    return reduce(DataFrame.unionByName, list(lines.values()))
