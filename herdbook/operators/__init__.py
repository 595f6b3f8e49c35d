"""Table operators: plain functions from a :class:`~herdbook.Ranch` to DataFrames."""
