"""Severity labels to the score the warehouse stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score of each recognised label; labels are compared exactly.
SEVERITY_SCORES = {"Minor": 1, "Moderate": 2, "Severe": 3}
DEFAULT_SCORE = 1


def severity_score(col: Column | str, scores: dict[str, int] | None = None,
                   default: int = DEFAULT_SCORE) -> Column:
    """Map a severity label to its integer score; anything else, null included, gets ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    table = SEVERITY_SCORES if scores is None else scores
    out = None
    for label, score in table.items():
        out = (F.when(c == F.lit(label), F.lit(score)) if out is None
               else out.when(c == F.lit(label), F.lit(score)))
    if out is None:
        return F.lit(default).cast("int")
    return out.otherwise(F.lit(default)).cast("int")
