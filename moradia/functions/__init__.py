"""Column expressions: ratios, tri-state rules, text keys, geometry."""

from moradia.functions.expressions import (
    any_state,
    ceil_share,
    family_code_to_id,
    keyword_match,
    problem_signature,
    round_half_even,
    safe_ratio,
    tri_state,
)
from moradia.functions.geometry import point_in_clipped_parts, reproject_utm_to_lonlat, utm_inverse

__all__ = [
    "any_state",
    "ceil_share",
    "family_code_to_id",
    "keyword_match",
    "point_in_clipped_parts",
    "problem_signature",
    "reproject_utm_to_lonlat",
    "round_half_even",
    "safe_ratio",
    "tri_state",
    "utm_inverse",
]
