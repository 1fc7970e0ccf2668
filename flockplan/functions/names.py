"""Collision-free names for temporary columns."""

from pyspark.sql import DataFrame


def unused_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Prefix ``base_name`` with underscores until it matches no column in ``dfs`` (case-insensitive)."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name = f"_{base_name}"
    return base_name
