"""Streams fed in several files with a restart and a redelivered file must equal the batch result."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinelake.functions import blocks
from cinelake.operators import recommend
from cinelake.schemas import SCHEMAS
from cinelake.streaming import genres
from cinelake.plans import jobs
from cinelake.streaming.common import read_if_present, read_stream, run_to_end
from cinelake.tables import load_tables
from tests.conftest import data_dir
from tests.oracle import assert_same

SCALE = "odd"
PARTS = 5


def _split(table: str, landing: str) -> list[str]:
    """Write the stored table as PARTS files in stored order, with increasing times."""
    data = pq.read_table(os.path.join(data_dir(SCALE), f"{table}.parquet"))
    step = -(-data.num_rows // PARTS)
    files = []
    staging = landing + "-staging"
    os.makedirs(staging, exist_ok=True)
    for i in range(PARTS):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    os.makedirs(landing, exist_ok=True)
    return files


def _deliver(files: list[str], landing: str, suffix: str = "") -> None:
    for path in files:
        target = os.path.join(landing, os.path.basename(path).replace(".parquet", f"{suffix}.parquet"))
        shutil.copy2(path, target)


def _run_twice(spark, table, landing, start):
    """Feed the first files, stop, then the rest plus a redelivered first file; restart each time."""
    files = _split(table, landing)
    _deliver(files[:2], landing)
    run_to_end(start(read_stream(spark, landing, SCHEMAS[table], files_per_batch=1)))
    _deliver(files[2:], landing)
    _deliver(files[:1], landing, suffix="-again")
    os.utime(os.path.join(landing, "part-000-again.parquet"), (1_700_000_100, 1_700_000_100))
    run_to_end(start(read_stream(spark, landing, SCHEMAS[table], files_per_batch=1)))


def test_stream_jobs_read_tables_stored_as_folders(spark, scratch_dir):
    names = ["users", "movie", "genre", "movie_genre", "ratings", "watch_history", "rating_requests"]
    for name in names:
        table = load_tables(spark, data_dir(SCALE))[name]
        table.repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.stream_watch_history, jobs.stream_give_rating, jobs.stream_requests_per_hour,
                jobs.stream_trending_titles, jobs.stream_favourite_genre):
        rows = [r.asDict() for r in job(spark, scratch_dir).drop("watched_at").collect()]
        want = [r.asDict() for r in job(spark, data_dir(SCALE)).drop("watched_at").collect()]
        assert rows and sorted(map(str, rows)) == sorted(map(str, want)), job.__name__


def test_only_a_missing_path_counts_as_no_rows(spark, scratch_dir):
    schema = SCHEMAS["ratings"]
    assert read_if_present(spark, f"{scratch_dir}/none", schema).count() == 0
    with pytest.raises(Exception):
        read_if_present(spark, "nosuchscheme://x/y", schema).count()


def test_stream_favourite_genre_equals_batch(spark, scratch_dir):
    t = load_tables(spark, data_dir(SCALE))
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    _run_twice(spark, "ratings", f"{scratch_dir}/in",
               lambda s: genres.stream_favourite_genre(t, s, sink, ckpt))
    got = genres.current_favourites(spark, sink).collect()
    want = recommend.favourite_genres(t).collect()
    assert_same(got, want)


def test_stream_favourite_genre_spreads_popular_movies(spark, scratch_dir, monkeypatch):
    t = load_tables(spark, data_dir("sf0.001"))
    tasks = []

    def spread(many, few, key, item, counted):
        top = counted.groupBy(key).count().orderBy(F.desc("count")).first()[key]
        joined = blocks.join_spread(many, few, key, item, counted)
        tasks.append(joined.where(F.col(key) == top).select(F.spark_partition_id()).distinct().count())
        return joined

    monkeypatch.setattr(blocks, "SPREAD_ROWS", 10)
    monkeypatch.setattr(genres, "join_spread", spread)
    jobs.stream_favourite_genre(spark, data_dir("sf0.001"), f"{scratch_dir}/out")
    got = genres.current_favourites(spark, f"{scratch_dir}/out").collect()
    assert sorted(got) == sorted(recommend.favourite_genres(t).collect())
    assert max(tasks) > 1
