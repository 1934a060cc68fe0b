"""DataFrame operators: keys, the star transform, checks, loads, SCD."""
