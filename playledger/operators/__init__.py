"""DataFrame operators: unnesting, validation, keep-first dedup, anti-joins,
cursors, constraints and reports. Each takes and returns DataFrames."""
