"""Business rules shared by several analyses: case closure and victim age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status descriptions that mean the case is still open.
OPEN_STATUSES = ("UNK", "Invest Cont")

# Victim age bands: (label, lowest age, highest age), ends inclusive; ages are whole numbers.
AGE_BANDS = (
    ("Kids", None, 17),
    ("Young Adults", 18, 24),
    ("Adults", 25, 64),
    ("Elderly", 65, None),
)
# Description text that marks an aggravated assault (case-sensitive).
AGGRAVATED_ASSAULT = "AGGRAVATED ASSAULT"


def closed_flag(status_desc: Column, null_is_closed: bool = True) -> Column:
    """1 when a case is closed, else 0. A status is open when it is one of ``OPEN_STATUSES``;
    ``null_is_closed`` decides a missing status."""
    is_open = status_desc.isin(*OPEN_STATUSES)
    if null_is_closed:
        return F.when(is_open, 0).otherwise(1)
    return F.when(~is_open, 1).otherwise(0)


def age_band(age: Column, bands=AGE_BANDS, default: str = "Unknown") -> Column:
    """Label of the first band that holds ``age``; ``default`` when none does or age is NULL."""
    expr = None
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def age_band_rule(bands=AGE_BANDS, default: str = "Unknown"):
    """The banding as a plain Python function of one age, for callers that supply their own
    classification rule to ``plans.age.count_age_bands_with_rule``. The returned function
    closes over its bands only, so it is shipped to Python workers by value."""
    bands = tuple(bands)

    def rule(age):
        if age is None:
            return default
        for label, lo, hi in bands:
            if (lo is None or age >= lo) and (hi is None or age <= hi):
                return label
        return default

    return rule
