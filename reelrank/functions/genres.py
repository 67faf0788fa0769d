"""Conversions between a movie's genre flags, pipe-delimited genre string and bitmask."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.schema import GENRE_FLAGS, GENRES, NO_GENRE

# SQL expressions that extract each genre's bit from the `genre_mask` column, in flag order.
GENRE_BITS = tuple(f"(shiftright(genre_mask, {bit}) & 1)" for bit in range(len(GENRES)))


def genre_text() -> Column:
    """Return the `|`-delimited names of genres whose flag is 1, or `unknown` if there are none."""
    names = ", ".join(
        f"if({flag} = 1, '{name}', null)" for flag, name in zip(GENRE_FLAGS, GENRES)
    )
    return F.expr(f"coalesce(nullif(concat_ws('|', {names}), ''), '{NO_GENRE}')")


def genre_tokens(genres_col: str = "genres") -> Column:
    """Split a genre string into its non-empty names, preserving order."""
    return F.expr(f"array_remove(split({genres_col}, r'\\|'), '')")


def genre_flag_list() -> Column:
    """Return a multi-hot array of genres, in flag order."""
    return F.expr(
        "array({})".format(", ".join(f"if({flag} = 1, 1, 0)" for flag in GENRE_FLAGS))
    )


def genre_mask() -> Column:
    """Pack the genre flags into an integer bitmask, which is cheap to join to billions of rows."""
    bits = (f"if({flag} = 1, {1 << bit}, 0)" for bit, flag in enumerate(GENRE_FLAGS))
    return F.expr(" + ".join(bits))
