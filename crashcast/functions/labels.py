"""Severity label of a collision from its injured and killed counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four labels the map legend uses.
INJURY = "Injury"
INJURY_AND_DEATH = "Injury+Death"
DEATH = "Death"
UNSPECIFIED = "Unspecified"


def severity_label(injured: Column | str, killed: Column | str) -> Column:
    """``Injury``, ``Injury+Death``, ``Death`` or ``Unspecified``.

    A NULL in either count gives ``Unspecified`` (the comparisons are NULL and
    fall through), as do zero injured and zero killed.
    """
    i = F.col(injured) if isinstance(injured, str) else injured
    k = F.col(killed) if isinstance(killed, str) else killed
    return (
        F.when((i > 0) & (k == 0), F.lit(INJURY))
        .when((i > 0) & (k > 0), F.lit(INJURY_AND_DEATH))
        .when((i == 0) & (k > 0), F.lit(DEATH))
        .otherwise(F.lit(UNSPECIFIED))
    )
