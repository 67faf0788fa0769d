"""Tests for label rules as job settings, and for previews of alternative rules and towers."""

from dataclasses import replace

import pytest

from reelrank.functions.labels import LabelRules
from reelrank.plans.retrieval_data import prepare_retrieval_data
from tests.support import read_json

STRICT_LABEL_RULES = LabelRules(
    like_threshold=5, neutral_rating=4, observed_weight=2, unobserved_weight=0.125
)


@pytest.mark.parametrize("change", [{"neutral_rating": 5}, {"unobserved_weight": -1}])
def test_rejects_invalid_label_rules(change):
    with pytest.raises(ValueError, match="must"):
        replace(STRICT_LABEL_RULES, **change)
