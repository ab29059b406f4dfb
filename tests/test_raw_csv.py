"""CSV files on storage: raw uploads and typed headerless snapshots."""

from pyspark.sql import types as T

from reelstats.sources import raw_csv


def test_raw_files_numbered_over_files_in_name_order(spark, tmp_path):
    folder = tmp_path / "reviews"
    folder.mkdir()
    # Made-up reviews; the second file sorts first by name.
    (folder / "movie_reviews_000_0001.csv").write_text(
        'movie_id,user_name,review_content,user_rating\n9,u9,"late",4\n', encoding="utf-8")
    (folder / "movie_reviews_000_0000.csv").write_text(
        'movie_id,user_name,review_content,user_rating\r\n'
        '4,u10,"good, really",8\r\n'
        '4,u11,"said ""wow""\ntwice",9\r\n'
        '5,u12,ok,\\N\r\n', encoding="utf-8")
    rows = raw_csv.read_raw_csv(spark, str(folder), "movie_reviews").orderBy("id").collect()
    assert [r.id for r in rows] == [1, 2, 3, 4]
    assert rows[0].review_content == "good, really" and rows[0].user_rating == 8.0
    assert rows[1].review_content == 'said "wow"\ntwice'
    assert rows[2].user_rating is None
    assert rows[3].movie_id == 9


def test_typed_snapshot_is_lenient(spark, tmp_path):
    folder = tmp_path / "movies"
    folder.mkdir()
    (folder / "part-m-00000").write_text("1,Alpha,2001,7.5\n2,Beta,year,x\n3,Gamma\n4,D,1,2,extra\n",
                                         encoding="utf-8")
    schema = T.StructType([T.StructField("movie_id", T.IntegerType()),
                           T.StructField("movie_name", T.StringType()),
                           T.StructField("year", T.IntegerType()),
                           T.StructField("rating", T.DoubleType())])
    rows = {r.movie_id: r for r in raw_csv.scan_typed_csv(spark, str(folder), schema).collect()}
    assert rows[1].rating == 7.5 and rows[2].year is None and rows[2].rating is None
    assert rows[3].year is None and rows[4].rating == 2.0


def test_dump_files_read_as_numbered_lines(spark, tmp_path):
    from reelstats.operators import dump_reports
    from reelstats.sources import dump
    (tmp_path / "movies").mkdir()
    (tmp_path / "movie_genres").mkdir()
    (tmp_path / "movies" / "part-m-00000").write_text(
        "movie_id,movie_name,year,director,a,b,c,d,rating,e,f,g,h,i,j\n"
        "1,Alpha,2001,Ann,w,CN,zh,2001-01-01,7.0,100,s,90,i,d,v\n"
        "2,Beta,2001,Ann,w,CN,zh,2001-02-01,7.25,200,s,90,i,d,v\r\n", encoding="utf-8")
    (tmp_path / "movie_genres" / "part-m-00000").write_text("1,1,Drama\n2,2,Drama\n",
                                                            encoding="utf-8")
    lines = dump.read_dump_files(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [(r.line_id, r.file) for r in lines] == [
        (1, "movie_genres/part-m-00000"), (2, "movie_genres/part-m-00000"),
        (3, "movies/part-m-00000"), (4, "movies/part-m-00000"), (5, "movies/part-m-00000")]
    assert lines[3].line.startswith("1,Alpha")
    df = dump.read_dump_files(spark, str(tmp_path))
    assert {r.year: r.avg_rating for r in dump_reports.text_yearly_rating(df).collect()} == {2001: 7.12}
