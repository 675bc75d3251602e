"""Spark schemas of the eight catalog tables and the two raw inputs."""

from pyspark.sql import types as T

_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()
_TS = T.TimestampNTZType()
RATING = T.DecimalType(2, 1)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


USERS = _struct(("id", _L, False), ("username", _S, False), ("email", _S, False), ("password", _S, False))
USER_FOLLOWS = _struct(("follower_id", _L, False), ("followed_id", _L, False), ("followed_at", _TS, True))
MOVIE = _struct(("id", _L, False), ("title", _S, False), ("release_year", _I, True), ("runtime", _I, True))
RATINGS = _struct(("user_id", _L, False), ("movie_id", _L, False), ("rating", RATING, False), ("rated_date", _TS, True))
GENRE = _struct(("id", _L, False), ("name", _S, False))
MOVIE_GENRE = _struct(("movie_id", _L, False), ("genre_id", _L, False))
WATCH_HISTORY = _struct(("user_id", _L, False), ("movie_id", _L, False), ("watched_at", _TS, True))
WATCHLIST = _struct(("user_id", _L, False), ("movie_id", _L, False), ("added_at", _TS, True))

# Raw title dump: every column is text, and the two characters \N mean "missing".
TITLE_DUMP_COLUMNS = ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                      "startYear", "endYear", "runtimeMinutes", "genres")
TITLE_BASICS = T.StructType([T.StructField(c, _S, True) for c in TITLE_DUMP_COLUMNS])

RATING_REQUESTS = _struct(("request_id", _L, False), ("username", _S, True), ("title", _S, True),
                          ("rating", T.DecimalType(4, 2), True), ("requested_at", _TS, True))

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "user_follows": USER_FOLLOWS,
    "movie": MOVIE,
    "ratings": RATINGS,
    "genre": GENRE,
    "movie_genre": MOVIE_GENRE,
    "watch_history": WATCH_HISTORY,
    "watchlist": WATCHLIST,
    "title_basics": TITLE_BASICS,
    "rating_requests": RATING_REQUESTS,
}

# Primary keys, unique columns and foreign keys declared by the catalog schema.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("id",),
    "movie": ("id",),
    "genre": ("id",),
    "ratings": ("user_id", "movie_id"),
    "user_follows": ("follower_id", "followed_id"),
    "movie_genre": ("movie_id", "genre_id"),
    "watch_history": ("user_id", "movie_id"),
    "watchlist": ("user_id", "movie_id"),
}

REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("users", "id"), ("users", "username"), ("users", "email"), ("users", "password"),
    ("movie", "id"), ("movie", "title"),
    ("genre", "id"), ("genre", "name"),
    ("ratings", "user_id"), ("ratings", "movie_id"), ("ratings", "rating"),
    ("user_follows", "follower_id"), ("user_follows", "followed_id"),
    ("movie_genre", "movie_id"), ("movie_genre", "genre_id"),
    ("watch_history", "user_id"), ("watch_history", "movie_id"),
    ("watchlist", "user_id"), ("watchlist", "movie_id"),
)

UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (("users", "username"), ("users", "email"), ("genre", "name"))

# (child table, child column, parent table); every parent key is ``id``.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("user_follows", "follower_id", "users"),
    ("user_follows", "followed_id", "users"),
    ("ratings", "user_id", "users"),
    ("watch_history", "user_id", "users"),
    ("watchlist", "user_id", "users"),
    ("ratings", "movie_id", "movie"),
    ("watch_history", "movie_id", "movie"),
    ("watchlist", "movie_id", "movie"),
    ("movie_genre", "movie_id", "movie"),
    ("movie_genre", "genre_id", "genre"),
)

MAX_RATING = "5.0"
