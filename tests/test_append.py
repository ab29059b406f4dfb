"""Appending uploads to a catalogue: keys, rejected rows and repeated runs."""

import pandas as pd

from reelstats.config import subdir
from reelstats.plans import jobs
from reelstats.sinks.publish import read_published

from .conftest import table_dir

CHILDREN = ["movie_actors", "movie_genres", "movie_reviews"]


def test_rows_follow_the_existing_keys(spark, data_dir):
    folder = table_dir(data_dir, "odd")
    got = jobs.append_uploads(spark, folder).toPandas()
    loaded = {t: getattr(jobs, f"load_{t}_csv")(spark, folder).toPandas() for t in ["movies", *CHILDREN]}
    old = {t: pd.read_parquet(f"{folder}/{t}.parquet") for t in loaded}
    target = subdir(spark, "extended_catalogue")
    films = len(loaded["movies"])
    for table, rows in loaded.items():
        key = "movie_id" if table == "movies" else "id"
        top = int(old[table][key].max())
        film = rows["movie_id"]
        fits = film.isna() | film.between(1, films)
        mine = got[got["table_name"] == table].set_index("load_id").loc[rows[key]]
        assert (mine["status"] == "added").tolist() == fits.tolist()
        assert mine["new_id"].dropna().tolist() == (rows[key] + top)[fits].tolist()
        assert mine["movie_id"].dropna().tolist() == (film + old["movies"]["movie_id"].max())[fits].dropna().tolist()
        table_now = read_published(spark, table, target)
        assert table_now.columns == list(old[table].columns)
        ids = sorted(r[0] for r in table_now.select(key).collect())
        assert ids == sorted([*old[table][key], *(rows[key] + top)[fits]])
        if table != "movies":
            assert read_published(spark, f"rejected_{table}", target).count() == (~fits).sum()
    assert (got["status"] == "rejected").any()
    again = jobs.append_uploads(spark, folder).toPandas()
    order = ["table_name", "load_id"]
    assert again.sort_values(order).reset_index(drop=True).equals(got.sort_values(order).reset_index(drop=True))


def test_empty_catalogue_keeps_the_load_numbers(spark, data_dir, tmp_path):
    folder = table_dir(data_dir, "sf0.001")
    for table in ["movies", *CHILDREN]:
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    spark.read.parquet(f"{folder}/upload_files.parquet").write.parquet(str(tmp_path / "upload_files.parquet"))
    got = jobs.append_uploads(spark, str(tmp_path)).where("status = 'added'")
    assert got.count() and got.where("new_id <> load_id").count() == 0
