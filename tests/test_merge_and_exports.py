"""Merged movies, users' own records and recommendation changes against plain computations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from cinelake.functions.text import normalize_title
from cinelake.operators import exports, merge, recommend
from cinelake.plans import jobs
from cinelake.tables import load_tables
from tests.conftest import data_dir

SCALE = "odd"


def test_merged_movies_keep_the_earliest_row_of_each_key(spark, scratch_dir):
    t = load_tables(spark, data_dir(SCALE))
    got = jobs.merge_movies(spark, data_dir(SCALE), scratch_dir).collect()
    titles = t.movie.select("id", normalize_title("title").alias("title")).collect()
    first = {}
    for r in titles:
        first[r.title] = min(r.id, first.get(r.title, r.id))
    kept = {r.id: first[r.title] for r in titles}
    assert any(a != b for a, b in kept.items())

    groups = defaultdict(list)
    for name, (other, time) in merge.REFERRING.items():
        for r in t[name].collect():
            at = r[time] if time else None
            groups[name, kept.get(r.movie_id, r.movie_id), r[other]].append(
                (at is None, at or dt.datetime.min, r.movie_id, r.rating if name == "ratings" else None, at))
    want = {key: min(rows, key=lambda r: r[:3])[3:] for key, rows in groups.items()}
    assert {(r.table_name, r.movie_id, r.ref_id): (r.rating, r.noted_at) for r in got} == want and len(got) == len(want)

    movies = {r.id for r in spark.read.parquet(f"{scratch_dir}/movie.parquet").collect()}
    assert movies == set(kept.values())
    again = merge.merge_movies(load_tables(spark, scratch_dir), merge.same_title_merges(t.movie))
    assert sorted(map(str, merge.references(again).collect())) == sorted(map(str, got))


def test_each_user_gets_all_their_rows(spark):
    t = load_tables(spark, data_dir(SCALE))
    records = jobs.user_data_export(spark, data_dir(SCALE)).collect()
    assert sorted(r.user_id for r in records) == sorted({r.id for r in t.users.select("id").collect()})
    assert "password" not in records[0].asDict(recursive=True)
    titles = {r.id: r.title for r in t.movie.collect()}
    for name, (table, values) in exports.LISTS.items():
        own = defaultdict(set)
        for r in t[table].collect():
            own[r.user_id].add((r.movie_id, titles.get(r.movie_id), *(r[v] for v in values)))
        for r in records:
            assert [x[0] for x in r[name]] == sorted(x[0] for x in own[r.user_id])
            assert {tuple(x) for x in r[name]} == own[r.user_id]
    edges = {tuple(r) for r in t.user_follows.select("follower_id", "followed_id").collect()}
    for name, own, other in (("follows", 0, 1), ("followers", 1, 0)):
        near = defaultdict(list)
        for e in sorted(edges, key=lambda e: e[other]):
            near[e[own]].append(e[other])
        assert all(r[name] == near[r.user_id] for r in records)


def test_changes_turn_old_recommendations_into_new_ones(spark, scratch_dir):
    t = load_tables(spark, data_dir(SCALE))
    ranks = lambda df: {(r.user_id, r.movie_id): r["rank"] for r in df.collect()}
    before = ranks(recommend.movie_recommend_all(exports.known_before(t, jobs.SINCE), jobs.AS_OF))
    after = ranks(recommend.movie_recommend_all(t, jobs.AS_OF))
    changes = jobs.recommendation_changes(spark, data_dir(SCALE), out=scratch_dir).collect()
    assert changes and all(r.old_rank != r.new_rank for r in changes)
    for r in changes:
        assert before.pop((r.user_id, r.movie_id), None) == r.old_rank
        if r.new_rank is not None:
            before[r.user_id, r.movie_id] = r.new_rank
    assert before == after
    assert jobs.recommendation_changes(spark, data_dir(SCALE), out=scratch_dir).count() == 0
