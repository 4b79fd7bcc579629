"""Window clauses for operators that work both on a whole table and within groups."""

from __future__ import annotations

from collections.abc import Sequence


def over(partition_by: Sequence[str], order_by: Sequence[str] = ()) -> str:
    """Build a SQL window clause from partition and order expressions, either of which may be empty."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause})"
