"""Held-out quality of the rating model, brute-force recommendations, title variants and file round trips."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from cinelake.functions.text import WHITESPACE
from cinelake.operators import learned
from cinelake.plans import jobs
from cinelake.tables import load_tables
from tests.conftest import data_dir


def test_learned_model_beats_movie_mean_baseline(spark, scratch_dir):
    folder = data_dir("sf0.01")
    held = jobs.learned_rating_model(spark, folder, out=scratch_dir)
    t = load_tables(spark, folder)
    data = learned.model_ratings(t)
    train = data.where(~learned.is_held_out())
    mean = train.agg(F.avg("y")).first()[0]
    movie_mean = train.groupBy("movie_id").agg(F.avg("y").alias("m"))
    base = (data.where(learned.is_held_out()).join(movie_mean, "movie_id", "left")
            .select(F.sqrt(F.avg((F.col("y") - F.coalesce("m", F.lit(mean))) ** 2))).first()[0])
    rows = held.collect()
    assert rows and all(r["predicted"] is not None for r in rows)
    assert len(rows) == data.where(learned.is_held_out()).count()
    rmse = math.sqrt(sum((float(r["rating"]) - r["predicted"]) ** 2 for r in rows) / len(rows))
    assert rmse <= 0.95 * base, (rmse, base)
    assert os.path.isdir(os.path.join(scratch_dir, "model", "movie_bias"))


def test_learned_recommendations_are_the_best_unseen(spark, scratch_dir):
    folder = data_dir("odd")
    t = load_tables(spark, folder)
    model = learned.fit(learned.model_ratings(t))
    got = learned.learned_recommend_all(t, model).collect()
    bias = {r["movie_id"]: r["movie_bias"] for r in model.movie_bias.collect()}
    movies = sorted((r["id"] for r in t.movie.select("id").collect()), key=lambda m: (-bias.get(m, 0.0), m))
    seen = defaultdict(set)
    for r in t.ratings.select("user_id", "movie_id").union(t.watch_history.select("user_id", "movie_id")).collect():
        seen[r[0]].add(r[1])
    by_user = defaultdict(list)
    for r in got:
        by_user[r["user_id"]].append((r["rank"], r["movie_id"]))
    for (u,) in t.users.select("id").collect():
        want = [m for m in movies if m not in seen[u]][:10]
        assert [m for _, m in sorted(by_user[u])] == want, u


def _normal(title: str) -> str:
    s = unicodedata.normalize("NFKC", title).lower()
    out, last_space = [], False
    for ch in s:
        if ch in WHITESPACE:
            if not last_space:
                out.append(" ")
            last_space = True
        else:
            out.append(ch)
            last_space = False
    return "".join(out).strip(" ")


def test_title_variants_against_python(spark):
    folder = data_dir("odd")
    titles = [r["title"] for r in load_tables(spark, folder).movie.select("title").collect()]
    groups, counts = defaultdict(set), defaultdict(int)
    for title in titles:
        groups[_normal(title)].add(title)
        counts[_normal(title)] += 1
    want = {k: (sorted(v), counts[k]) for k, v in groups.items() if len(v) >= 2}
    got = {r["normalized"]: (r["variants"], r["n_movies"]) for r in jobs.title_variants(spark, folder).collect()}
    assert got == want
