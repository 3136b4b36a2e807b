"""DataFrame operators: cleaning, keyed upsert, star-schema filters and
report measures. Each takes and returns DataFrames and triggers no job
unless its docstring says so."""
