"""Column-level functions used by the tables and reports."""

from pitlane.functions.columns import (cast_as, is_dnf, lap_ms, plain_decimal_text, to_date,
                                       to_int, to_points)

__all__ = ["cast_as", "is_dnf", "lap_ms", "plain_decimal_text", "to_date", "to_int", "to_points"]
