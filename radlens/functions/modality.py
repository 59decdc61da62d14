"""Normalisation of raw modality codes to the five reporting groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from radlens.functions.util import as_col

# Raw codes accepted for each reporting group. Matching is exact: case and
# white space matter, and every other code (or NULL) is OTHER.
MODALITY_GROUPS: dict[str, tuple[str, ...]] = {
    "XRAY": ("XR", "XRAY", "X-RAY"),
    "CT": ("CT",),
    "MRI": ("MRI", "MR"),
    "US": ("US", "ULTRASOUND"),
}
OTHER = "OTHER"


def normalize_modality(col: str | Column,
                       groups: dict[str, tuple[str, ...]] | None = None,
                       other: str = OTHER) -> Column:
    """Map a raw modality code to its group with a CASE expression (codegen friendly)."""
    c = as_col(col)
    expr = None
    for group, codes in (groups or MODALITY_GROUPS).items():
        cond = c.isin(*codes)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(other))
