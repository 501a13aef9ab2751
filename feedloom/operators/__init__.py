"""Reusable DataFrame operators that Spark has no single built-in for."""

from feedloom.operators.components import connected_components
from feedloom.operators.row_ids import with_row_id

__all__ = ["connected_components", "with_row_id"]
