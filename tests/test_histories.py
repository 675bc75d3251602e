"""Sets watched together, next watches, users of one taste and rating delays against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinelake.operators import histories
from cinelake.schemas import SCHEMAS
from cinelake.streaming import delays
from cinelake.streaming.common import read_stream, run_to_end
from cinelake.tables import load_tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tests.test_streaming import _deliver, _split

START = dt.datetime(2024, 1, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, watched_at timestamp_ntz")


def random_history(seed, users, movies):
    """Some users copy most of another's history; rows repeat and lack times."""
    rng = random.Random(seed)
    sets = []
    for _ in range(users):
        if sets and rng.random() < 0.5:
            own = set(rng.choice(sets))
            own = {m for m in own if rng.random() < 0.9} | {rng.randrange(movies)}
        else:
            own = set(rng.sample(range(movies), rng.randint(1, 12)))
        sets.append(own)
    rows = [(u, m, None if rng.random() < 0.1 else START + dt.timedelta(hours=rng.randrange(500)))
            for u, own in enumerate(sets, 1) for m in own]
    rows += rng.sample(rows, len(rows) // 5)
    return sets, rows


@pytest.mark.parametrize("share", [0.1, 0.07])
def test_sets_watched_together_equal_counting_all(spark, share):
    sets, rows = random_history(1, 100, 14)
    got = {tuple(r.movies): r.n_users for r in histories.watched_together(frame(spark, rows), share).collect()}
    count = Counter(c for own in sets if own for n in range(3, len(own) + 1) for c in itertools.combinations(sorted(own), n))
    assert got == {c: n for c, n in count.items() if n >= round(share * 100)} and got
    assert min(got.values()) == round(share * 100)  # exactly that share is enough


def test_neighbours_equal_comparing_all(spark):
    sets, rows = random_history(2, 300, 400)
    got = {(r.user_a, r.user_b): (r.common_movies, r.similarity)
           for r in histories.taste_neighbours(frame(spark, rows)).collect()}
    want = {}
    for (a, x), (b, y) in itertools.combinations([(i, s) for i, s in enumerate(sets, 1) if len(s) >= 5], 2):
        if len(x & y) / len(x | y) >= 0.4:
            want[a, b] = (len(x & y), len(x & y) / len(x | y))
    assert got.items() <= want.items() and len(got) >= 0.9 * len(want) > 50
    assert {p for p, (_, s) in want.items() if s == 1} <= set(got)


def test_one_movie_that_all_have_watched_makes_no_users_alike(spark):
    users = spark.range(1, 2001).selectExpr("array(0L, id * 4, id * 4 + 1, id * 4 + 2, id * 4 + 3) AS movies")
    keys = users.select(F.explode(histories._band_keys("movies", histories.BANDS)).alias("key")).groupBy("key").count()
    assert keys.where("count > 1").isEmpty()


def test_next_watch_beats_the_most_watched_movie_and_ignores_what_it_predicts(spark):
    history = load_tables(spark, data_dir("sf0.01")).watch_history
    got = histories.next_watch(history).collect()
    watches = {}
    for r in sorted(set(map(tuple, history.where("watched_at IS NOT NULL").collect())), key=lambda r: (r[0], r[2], r[1])):
        watches.setdefault(r[0], []).append(r[1])
    held = {u: own.pop() for u, own in watches.items() if len(own) > 1}
    assert {r.user_id: r.movie_id for r in got} == held and len(got) == len(held)
    assert all(r.predicted_id not in watches[r.user_id] for r in got)
    (top, _), = Counter(m for own in watches.values() for m in own).most_common(1)
    assert sum(r.predicted_id == r.movie_id for r in got) > sum(m == top for m in held.values())


def test_next_watch_depends_on_earlier_watches_alone(spark):
    at = lambda day: START + dt.timedelta(days=day)
    rows = [(u, m, at(d)) for u in range(1, 9) for d, m in enumerate((1, 2, 3))]
    rows += [(20, 1, at(0)), (20, 2, at(1)), (21, 3, at(0)), (22, 5, None), (23, 1, at(0)), (23, 2, at(1)), (23, 3, at(2))]
    predict = lambda last: {r.user_id: r.predicted_id for r in histories.next_watch(
        frame(spark, rows + [(20, last, at(2)), (21, last, at(1)), (23, last, at(3))])).collect()}
    first = predict(7)
    assert first == predict(8)
    assert first[20] == 3 and 21 in first and 22 not in first and 23 not in first  # 23 has seen every movie in training


def test_empty_histories(spark):
    none = frame(spark, [])
    for operator in (histories.watched_together, histories.next_watch, histories.taste_neighbours):
        assert operator(none).collect() == []


def test_delays_equal_the_batch_join_whatever_the_order(spark, scratch_dir):
    """Both tables arrive in files, the ratings backwards; the stream stops, restarts and gets a file again."""
    inputs = {name: f"{scratch_dir}/{name}" for name in ("watch_history", "ratings")}
    files = {name: _split(name, landing) for name, landing in inputs.items()}

    def run():
        streams = [read_stream(spark, landing, SCHEMAS[name], files_per_batch=1) for name, landing in inputs.items()]
        run_to_end(delays.stream_delays(*streams, f"{scratch_dir}/out", f"{scratch_dir}/ckpt"))

    _deliver(files["watch_history"][:2], inputs["watch_history"])
    _deliver(files["ratings"][3:], inputs["ratings"])
    run()
    _deliver(files["watch_history"][2:], inputs["watch_history"])
    _deliver(files["ratings"][:3], inputs["ratings"])
    _deliver(files["ratings"][4:], inputs["ratings"], suffix="-again")
    run()
    want = duck(data_dir("odd")).execute(delays.WATCH_TO_RATING_DELAY_SQL).fetchall()
    assert_same(delays.stored_delays(spark, f"{scratch_dir}/out").collect(), want)
    assert want


def test_a_delay_of_exactly_one_day_counts(spark):
    rows = [(1, 1, START), (2, 1, START), (3, 1, START), (4, 1, START)]
    later = {1: 86_400, 2: 86_401, 3: 0, 4: -1}
    events = lambda rows: spark.createDataFrame(rows, "user_id bigint, movie_id bigint, at timestamp_ntz")
    found = delays.match(events(rows), events([(u, m, t + dt.timedelta(seconds=later[u])) for u, m, t in rows])).collect()
    assert {r.user_id: r.delay_seconds for r in found} == {1: 86_400, 3: 0}
