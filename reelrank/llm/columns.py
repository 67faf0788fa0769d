"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once however often `body` references it.

    Spark's subexpression elimination does not apply inside higher-order function lambdas, so an
    expression used in one would otherwise be recomputed for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_key() -> Column:
    """Build a row key from `doc_id` and a hash of `text`. It sorts by id, nulls last.

    The key is never null, so it works as a join key even for rows with a null or duplicate id.
    """
    fields = {
        "unnamed": "doc_id is null",
        "doc_id": "doc_id",
        "text_hash": "xxhash64(text)",
    }
    # Make the fields nullable to match stored keys, or a join would cast the key and reshuffle.
    return F.struct(
        *(F.expr(f"if(true, {value}, null) {name}") for name, value in fields.items())
    )
