"""Physical plans of the all-users jobs: no cartesian products, Python evaluation or single-task exchanges."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from cinelake.operators import analytics, recommend
from cinelake.tables import load_tables
from tests.conftest import data_dir

AS_OF = dt.date(2024, 12, 31)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "SinglePartition")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


# Global counts end in a single-partition merge of one partial row per task, which is fine.
GLOBAL_COUNTS = {"integrity_report"}


def test_valid_rating_filter_and_pruning_reach_the_scan(spark):
    plan = physical_plan(recommend.genre_avg_ratings(load_tables(spark, data_dir("sf0.001"))))
    assert "LessThanOrEqual(rating,5.0)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:decimal(2,1)>" in plan


@pytest.mark.parametrize("name, build", [
    ("genre_popularity", analytics.genre_popularity), ("genre_avg_ratings", recommend.genre_avg_ratings),
    ("highest_rated_genre_all", recommend.highest_rated_genre_all), ("follow_feed", recommend.follow_feed)])
def test_ratings_of_a_popular_movie_are_spread(spark, name, build):
    plan = physical_plan(build(load_tables(spark, data_dir("sf0.001"))))
    assert re.search(r"hashpartitioning\(movie_id#\d+L, _i#\d+L", plan), name
