"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

TEXT_SCHEMA = "doc_id bigint, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Names that could collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    *"key row text_hash size start end offset length class lane number slot shard".split(),
    *"blob holder findings dropped n_lines n_words kept failed score found pick turn node".split(),
    *"digest copy word bits host path verdict rule target epoch ids point tie count".split(),
    *"serial mask twice first salt keep_id part seen audit whole n form root".split(),
    "with.dot",
    "with`tick",
)


def random_text(seed, num_words: int) -> str:
    """Generate `num_words` random words, determined by `seed`."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "x"),
    (-5, "É🎬 ß\u00a0İ\u2028漢字\x00\x85\n"),
    (-6, random_text("long", 60_000)),
    (-7, "the same row twice"),
    (-7, "the same row twice"),
    (-7, "and another text under its id"),
    (None, "a row without an id"),
    (None, None),
]


def create_text_df(spark, rows) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with three partitions."""
    return create_df(spark, TEXT_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS` that is missing from `df`."""
    missing = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.withColumns(dict.fromkeys(missing, F.lit("mine")))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
