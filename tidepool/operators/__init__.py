"""DataFrame operators: each takes and returns DataFrames and adds no actions."""
