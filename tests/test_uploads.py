"""CSV uploads: record cutting, checks and numbered loading."""

import pytest

from reelstats.sources import catalogue as cat
from reelstats.sources import uploads

from .conftest import table_dir


def test_records_respect_quotes_and_null_marker():
    body = ('movie_id,user_name,review_content,user_rating\r\n'
            '4,u10,"good, really",8\r\n'
            '4,u11,"said ""wow""\ntwice",9\n'
            '\n'
            '5,u12,"\\N",\\N\n'
            '6,,"",7')
    recs = uploads.csv_records(body)
    assert recs[0] == ["movie_id", "user_name", "review_content", "user_rating"]
    assert recs[1] == ["4", "u10", "good, really", "8"]
    assert recs[2] == ["4", "u11", 'said "wow"\ntwice', "9"]
    assert recs[3] == ["5", "u12", "\\N", None]
    assert recs[4] == ["6", "", "", "7"]
    assert len(recs) == 5


def test_trailing_newline_adds_no_record():
    assert uploads.csv_records("a,b\n1,2\n") == [["a", "b"], ["1", "2"]]
    assert uploads.csv_records("a,b\r\n1,2") == [["a", "b"], ["1", "2"]]


def _uploads(spark, rows):
    return spark.createDataFrame(rows, "file_id long, target string, file_name string, body string")


def test_load_numbers_rows_over_files_in_name_order(spark):
    files = _uploads(spark, [
        (3, "movie_genres", "movie_genres_000_0001.csv", "movie_id,genre\n3,\"Crime\"\n-1,\\N\n"),
        (1, "movie_genres", "movie_genres_000_0000.csv", "movie_id,genre\n1,\"Drama\"\n2, Comedy\n"),
        (2, "movie_genres", "movie_genres_000_0000.csv", "movie_id,genre\n1,\"Drama\"\n2, Comedy\n"),
        (4, "movie_actors", "movie_actors_000_0000.csv", "movie_id,actor\n1,\"A\"\n"),
    ])
    got = [tuple(r) for r in uploads.load_uploads(files, "movie_genres").orderBy("id").collect()]
    assert got == [(1, 1, "Drama"), (2, 2, " Comedy"), (3, 3, "Crime"), (4, -1, None)]
    checks = {r.file_name: (r.header_ok, r.data_rows, r.bad_rows, r.copies)
              for r in uploads.upload_file_checks(files).collect()}
    assert checks == {"movie_genres_000_0000.csv": (True, 2, 0, 2),
                      "movie_genres_000_0001.csv": (True, 2, 0, 1),
                      "movie_actors_000_0000.csv": (True, 1, 0, 1)}


def test_movies_load_types_values(spark):
    header = ("movie_name,year,director,screenwriter,country,language,release_date,rating,"
              "rating_count,synopsis,duration,image_url,detail_url,video_url")
    body = (header + "\n"
            '"A, ""B""",2001,"D","W","CN","zh",2001-02-03,7.5,10,"s\nmore",90,i,d,v\n'
            '"C",year?,"D","W","CN","zh",03/02/2001,暂无评分,\\N,"s",90,i,d,\\N\r\n')
    files = _uploads(spark, [(1, "movies", "movies_000_0000.csv", body)])
    rows = uploads.load_uploads(files, "movies").orderBy("movie_id").collect()
    assert rows[0].movie_name == 'A, "B"' and rows[0].year == 2001
    assert str(rows[0].release_date) == "2001-02-03" and rows[0].rating == 7.5
    assert rows[0].synopsis == "s\nmore"
    assert rows[1].year is None and rows[1].release_date is None and rows[1].rating is None
    assert rows[1].rating_count is None and rows[1].video_url is None
    assert [r.movie_id for r in rows] == [1, 2]


def test_bad_header_or_width_rejects_target(spark):
    files = _uploads(spark, [
        (1, "movie_actors", "movie_actors_000_0000.csv", "movie_id,actor\n1,A,extra\n"),
        (2, "movie_genres", "movie_genres_000_0000.csv", "id,genre\n1,x\n"),
    ])
    checks = {r.file_name: (r.header_ok, r.bad_rows)
              for r in uploads.upload_file_checks(files).collect()}
    assert checks == {"movie_actors_000_0000.csv": (True, 1),
                      "movie_genres_000_0000.csv": (False, 0)}
    with pytest.raises(uploads.UploadRejected):
        uploads.require_valid_uploads(files, ["movie_actors"])
    with pytest.raises(uploads.UploadRejected):
        uploads.require_valid_uploads(files, ["movie_genres"])


def test_quoted_header_is_not_the_column_list(spark):
    files = _uploads(spark, [(1, "movie_actors", "movie_actors_000_0000.csv",
                              '"movie_id","actor"\n1,A\n')])
    row = uploads.upload_file_checks(files).first()
    assert row.header_ok is False and row.data_rows == 1 and row.bad_rows == 0


def test_ids_follow_files_and_rows_over_many_files(spark, data_dir):
    table = cat.upload_files(spark, table_dir(data_dir, "sf0.01")).repartition(5)
    files = table.toPandas().sort_values("file_id").drop_duplicates(["target", "file_name"])
    for target, column in (("movies", "movie_name"), ("movie_reviews", "review_content")):
        at = [name for name, _ in uploads.UPLOAD_COLUMNS[target]].index(column)
        own = files[files["target"] == target].sort_values("file_name")
        expected = [record[at] for body in own["body"] for record in uploads.csv_records(body)[1:]]
        got = uploads.load_uploads(table, target).select(uploads.UPLOAD_ID[target], column).collect()
        assert sorted(map(tuple, got)) == list(enumerate(expected, 1))
