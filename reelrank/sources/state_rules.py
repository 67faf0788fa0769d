"""Persist label rules alongside stored state so that counts stay consistent across runs."""

from pyspark.sql import SparkSession

from reelrank.functions.labels import LabelRules
from reelrank.sources.files import Folder

RULES_FILE = "label_rules.json"


def save_or_validate_rules(
    spark: SparkSession, state_dir: str, rules: LabelRules
) -> None:
    """Save the like threshold and neutral rating, or raise if they differ from the saved values.

    Sample weights may change between runs because no state depends on them.
    """
    folder = Folder(spark, state_dir)
    current = {
        "like_threshold": rules.like_threshold,
        "neutral_rating": rules.neutral_rating,
    }
    if (saved := folder.read_json(RULES_FILE)) is None:
        folder.write_json(RULES_FILE, current)
    elif saved != current:
        raise ValueError(
            f"{state_dir} was counted with {saved}; use a new folder for {current}."
        )


def load_saved_rules(spark: SparkSession, state_dir: str) -> LabelRules:
    """Load the rules saved by `save_or_validate_rules`, falling back to the defaults."""
    return LabelRules(**(Folder(spark, state_dir).read_json(RULES_FILE) or {}))
