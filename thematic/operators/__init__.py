"""DataFrame operators: each takes and returns DataFrames and adds no actions of its own,
except the size checks that decide whether a small dimension is broadcast."""
