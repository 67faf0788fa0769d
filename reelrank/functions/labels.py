"""Training labels and sample weights derived from star ratings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TOP_GRADE = 3
# These ratings count as dislikes regardless of the label rules.
IS_DISLIKE = "rating <= 2"


@dataclass(frozen=True)
class LabelRules:
    """Rules for mapping ratings to binary labels and sample weights.

    A rating at or above `like_threshold` is a like. Retrieval and evaluation drop `neutral_rating`
    and treat the rest as dislikes. A ranking row gets `observed_weight` if the user rated the
    movie, otherwise `unobserved_weight`. Relevance grades do not depend on these rules.
    """

    like_threshold: int = 4
    neutral_rating: int = 3
    observed_weight: float = 1.0
    unobserved_weight: float = 0.3

    def __post_init__(self):
        if self.neutral_rating >= self.like_threshold:
            raise ValueError("The neutral rating must lie below the like threshold.")
        if not (self.observed_weight >= 0 and self.unobserved_weight >= 0):
            raise ValueError("Sample weights must be at least 0.")

    def is_like(self, rating_col: str = "rating") -> str:
        """Return a SQL predicate that is true when `rating_col` is a like."""
        return f"{rating_col} >= {self.like_threshold}"

    def is_labelled(self) -> str:
        """Return a SQL predicate that is true when `rating` is a like or a dislike."""
        return f"rating <> {self.neutral_rating}"


def binary_label(rules: LabelRules = LabelRules()) -> Column:
    """Return 1 for a like, 0 for a dislike, and null for a neutral or missing `rating`."""
    return F.expr(f"if({rules.is_labelled()}, int({rules.is_like()}), null)")


def relevance_grade() -> Column:
    """Map `rating` to a grade: 3 for five or more, 2 for four, 1 for three, 0 if lower or null."""
    return F.expr(
        "case when rating >= 5 then 3 when rating >= 3 then rating - 2 else 0 end"
    )


def label_source() -> Column:
    """Return the source of a relevance grade, distinguishing dislikes from unrated movies."""
    return F.expr("""case when rating is null then 'unobserved'
                when rating <= 2 then 'observed_negative'
                when rating = 3 then 'rating_3'
                when rating = 4 then 'rating_4'
                else 'rating_5' end""")


def sample_weight(rules: LabelRules = LabelRules()) -> Column:
    """Return the sample weight. By default a null `rating` is downweighted as weaker evidence."""
    return F.expr(
        f"if(rating is null, {rules.unobserved_weight}d, {rules.observed_weight}d)"
    )
