"""Mapping of recency and frequency scores to behavioural segment labels."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.functions.expressions import nested_literal

SCORE_LEVELS = 5

type SegmentRules = Sequence[tuple[str, str]]

# The ten standard segments as (regex, label) pairs. Each regex matches RF codes: recency digit, then frequency digit.
STANDARD_RULES: SegmentRules = (
    ("[1-2][1-2]", "hibernating"),
    ("[1-2][3-4]", "at_risk"),
    ("[1-2]5", "cant_loose"),
    ("3[1-2]", "about_to_sleep"),
    ("33", "need_attention"),
    ("[3-4][4-5]", "loyal_customers"),
    ("41", "promising"),
    ("51", "new_customers"),
    ("[4-5][2-3]", "potential_loyalists"),
    ("5[4-5]", "champions"),
)

_SCORES = range(1, SCORE_LEVELS + 1)
RF_CODES = tuple(
    f"{recency}{frequency}" for recency in _SCORES for frequency in _SCORES
)


def rf_code(recency_score: Column, frequency_score: Column) -> Column:
    """Return a customer's two-digit RF code, or null if either score is null."""
    return (recency_score * 10 + frequency_score).cast("string")


def segment_label(
    recency_score: Column, frequency_score: Column, rules: SegmentRules = STANDARD_RULES
) -> Column:
    """Return the label of the first rule that fully matches the RF code, or the code itself if none matches.

    Labels are precomputed for the 25 possible codes, so each row needs an array lookup instead of a regex match.
    """
    labels = [
        next((label for pattern, label in rules if re.fullmatch(pattern, code)), code)
        for code in RF_CODES
    ]
    return F.get(
        nested_literal(labels, "array<string>"),
        (recency_score - 1) * SCORE_LEVELS + frequency_score - 1,
    )
