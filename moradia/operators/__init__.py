"""Reusable DataFrame operators: null-safe and salted joins, numbering, spatial join."""

from moradia.operators.joins import (
    broadcast_if_small,
    keyed_override,
    null_safe_anti,
    null_safe_semi,
    salted_full_outer_join,
)
from moradia.operators.numbering import dense_number
from moradia.operators.spatial import outline_cells, overlapping_outlines, points_in_outlines, points_near_outlines

__all__ = [
    "broadcast_if_small",
    "dense_number",
    "keyed_override",
    "null_safe_anti",
    "null_safe_semi",
    "outline_cells",
    "overlapping_outlines",
    "points_in_outlines",
    "points_near_outlines",
    "salted_full_outer_join",
]
