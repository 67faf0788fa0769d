"""Double-precision arithmetic on array columns, evaluated in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.schema import EMBEDDING_DIM, numbered_columns

# Scale factor applied to a similarity before the sigmoid converts it to a score.
SCORE_SCALE = 5.0


def validate_vector_width(vector: str, width: int = EMBEDDING_DIM) -> Column:
    """Return `vector` unchanged, failing the job if it does not have `width` elements."""
    error_msg = f"concat('Expected vectors of width {width}, found ', coalesce(size({vector}), 0))"
    return F.expr(f"if(size({vector}) = {width}, {vector}, raise_error({error_msg}))")


def elements(vector: str, width: int = EMBEDDING_DIM) -> list[str]:
    """Return a SQL expression for each element of `vector`, cast to double."""
    return [f"double(get({vector}, {i}))" for i in range(width)]


def vector_element_exprs(vector: str, width: int = EMBEDDING_DIM) -> list[str]:
    """Return SQL expressions that expand `vector` into numbered, non-nullable columns."""
    names = numbered_columns(vector, width)
    return [
        f"coalesce(get({vector}, {i}), 0f) as {name}" for i, name in enumerate(names)
    ]


def dot(left: str, right: str, width: int = EMBEDDING_DIM) -> Column:
    """Compute the dot product of two vectors, each expanded by `vector_element_exprs` before a join.

    Scalar columns compile to compact arithmetic. With arrays, Spark would either interpret the
    expression or generate so many checks that the JVM would not JIT-compile it.
    """
    terms = zip(numbered_columns(left, width), numbered_columns(right, width))
    return F.expr(" + ".join(f"double({a}) * {b}" for a, b in terms))


def match_score(similarity: str) -> Column:
    """Convert a dot product or cosine similarity to the probability of a like."""
    return F.expr(f"1 / (1 + exp(-{SCORE_SCALE}d * {similarity}))")


def match_scores(similarities: str) -> Column:
    """Compute the `match_score` of each element of an array."""
    return F.transform(
        similarities, lambda value: 1 / (1 + F.exp(-SCORE_SCALE * value))
    )


def interaction_exprs(user: list[str], movie: list[str]) -> list[list[str]]:
    """Return SQL for both vectors' elements, their products and their absolute differences."""
    pairs = list(zip(user, movie))
    return [
        user,
        movie,
        [f"{u} * {m}" for u, m in pairs],
        [f"abs({u} - {m})" for u, m in pairs],
    ]
