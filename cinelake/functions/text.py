"""Text cleaning and parsing for the raw title dump and catalog titles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# The 29 characters that Python's str.strip() removes: U+0009-U+000D,
# U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MISSING = "\\N"  # the dump's marker for a missing value

# An optional sign followed by ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strip_text(col: Column | str) -> Column:
    """Remove the 29 whitespace characters from both ends; nothing else changes."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def is_int_text(col: Column) -> Column:
    """True when ``col`` is a signed ASCII integer that fits in 32 bits."""
    return col.rlike(INTEGER_TEXT) & col.try_cast("int").isNotNull()


def is_nullable_int_text(col: Column) -> Column:
    """True for the missing marker or a valid 32-bit integer text."""
    return (col == F.lit(MISSING)) | is_int_text(col)


def parse_nullable_int(col: Column) -> Column:
    """The missing marker becomes NULL; a valid integer text becomes its value.

    Other texts also give NULL; callers separate them with ``is_nullable_int_text``.
    """
    return F.when(is_int_text(col), col.try_cast("int"))


def genre_tokens(col: Column) -> Column:
    """Split a comma list of genre names and strip every token.

    Empty tokens are kept as empty strings; the missing marker is kept too and
    is filtered by the caller.
    """
    return F.transform(F.split(col, ","), strip_text)


def to_rating(col: Column) -> Column:
    """Round to one decimal, halves away from zero, as DECIMAL(2,1).

    Values that do not fit (beyond -9.9 .. 9.9) become NULL.
    """
    return F.round(col, 1).try_cast("decimal(2,1)")


_WS_RUN = "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]+"


@pandas_udf(T.StringType())
def normalize_title(titles: pd.Series) -> pd.Series:
    """NFKC, then Unicode lower case, then whitespace runs collapsed and trimmed."""
    def one(s):
        if s is None:
            return None
        return unicodedata.normalize("NFKC", s).lower()

    lowered = titles.map(one, na_action="ignore")
    return lowered.str.replace(_WS_RUN, " ", regex=True).str.strip(" ")
