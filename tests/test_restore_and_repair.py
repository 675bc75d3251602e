"""Restoring tables and repairing requests against going through the rows one by one."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

import pytest

from cinelake.functions.text import WHITESPACE
from cinelake.operators import integrity, restore
from cinelake.plans import jobs
from cinelake.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, SCHEMAS, UNIQUE_COLUMNS
from cinelake.tables import load_tables
from tests.conftest import data_dir


def load_one_by_one(stored):
    """Loaded and refused rows of each table, by the constraints as they are declared."""
    loaded, refused = {}, Counter()
    for name in restore.LOAD_ORDER:
        columns = SCHEMAS[name].fieldNames()
        taken, loaded[name] = set(), []
        for row in sorted(stored[name], key=lambda r: [(v is not None, v) for v in r]):
            values = dict(zip(columns, row))
            keys = [tuple(values[k] for k in PRIMARY_KEYS[name])] + [(c, values[c]) for t, c in UNIQUE_COLUMNS if t == name]
            if any(values[c] is None for t, c in REQUIRED_COLUMNS if t == name):
                reason = "not_null"
            elif name == "ratings" and values["rating"] > 5:
                reason = "rating_range"
            elif any(values[c] not in {r[0] for r in loaded[p]} for t, c, p in FOREIGN_KEYS if t == name):
                reason = "foreign_key"
            elif taken & set(keys):
                reason = "duplicate"
            else:
                taken |= set(keys)
                loaded[name].append(tuple(row))
                continue
            refused[name, keys[0][0], keys[0][1] if len(keys[0]) > 1 else None, reason] += 1
    return loaded, refused


def test_restored_tables_equal_loading_one_by_one(spark, scratch_dir):
    folder = data_dir("odd")
    t = load_tables(spark, folder)
    stored = {name: [tuple(r) for r in t[name].collect()] for name in restore.LOAD_ORDER}
    loaded, refused = load_one_by_one(stored)
    report = jobs.restore_tables(spark, folder, scratch_dir)
    assert {tuple(r)[:4]: r["refused_rows"] for r in report.collect()} == dict(refused) and refused
    new = load_tables(spark, scratch_dir)
    for name in restore.LOAD_ORDER:
        assert Counter(tuple(r) for r in new[name].collect()) == Counter(loaded[name])
        assert len(loaded[name]) + sum(n for k, n in refused.items() if k[0] == name) == len(stored[name])
    found = integrity.integrity_report(new).where("violations > 0").collect()
    assert {r["check"] for r in found} <= {"missing_history"}


def test_refused_rows_block_nobody(spark):
    """Made-up users in chains, where each shares a name or an address with the next one."""
    rng = random.Random(1)
    chain = [(i, f"n{i // 2}", f"e{(i + 1) // 2}", "x") for i in range(12)]
    rows = chain + [(i, f"n{rng.randint(0, 60)}", f"e{rng.randint(0, 60)}", "y") for i in range(20, 120)] + [(3, "n1", "e2", "x")]
    users = spark.createDataFrame(rows, SCHEMAS["users"])
    checked = restore.check_rows(users, "users", None)
    expected, _ = load_one_by_one({name: rows if name == "users" else [] for name in restore.LOAD_ORDER})
    assert sorted(map(tuple, restore.loaded_rows(checked).collect())) == sorted(expected["users"])
    assert sum(r["refused_rows"] for r in restore.refused_rows(checked).collect()) == len(rows) - len(expected["users"])


def normal(text):
    lowered = unicodedata.normalize("NFKC", text).lower()
    return " ".join(filter(None, re.split(f"[{WHITESPACE}]", lowered)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_requests(spark, scratch_dir, scale):
    folder = data_dir(scale)
    t = load_tables(spark, folder)
    before = {r["request_id"]: r for r in jobs.give_rating(spark, folder).collect()}
    found = {r["request_id"]: r for r in jobs.repair_rejected_requests(spark, folder, scratch_dir).collect()}
    assert set(found) == {i for i, r in before.items() if r["outcome"] in ("unknown_user", "unknown_title")}

    def matches(asked, stored):
        return [i for i, s in stored if s == asked] or [i for i, s in stored if s is not None and normal(s) == normal(asked)]

    users = [(r["id"], r["username"]) for r in t.users.collect()]
    movies = [(r["id"], r["title"]) for r in t.movie.collect()]
    requests = {r["request_id"]: r for r in t.rating_requests.collect()}
    rated = {(r["user_id"], r["movie_id"]) for r in t.ratings.collect()}
    rated |= {(r["user_id"], r["movie_id"]) for r in before.values() if r["outcome"] == "accepted"}
    for i in sorted(found):
        user, movie = (matches(requests[i][c], s) for c, s in (("username", users), ("title", movies)))
        pair = user[0] if len(user) == 1 else None, movie[0] if len(movie) == 1 else None
        rating = before[i]["rating"]
        outcome = ("unknown_user" if not user else "ambiguous_user" if len(user) > 1 else "unknown_title" if not movie
                   else "ambiguous_title" if len(movie) > 1 else "invalid_rating" if rating is None or rating > 5
                   else "duplicate_rating" if pair in rated else "accepted")
        if outcome == "accepted":
            rated.add(pair)
        assert tuple(found[i]) == (i, *pair, rating, outcome)

    again = jobs.repair_rejected_requests(spark, folder, scratch_dir)
    assert again.where("outcome = 'accepted'").isEmpty()
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/ratings")
    assert stored.count() == stored.select("user_id", "movie_id").distinct().count()
