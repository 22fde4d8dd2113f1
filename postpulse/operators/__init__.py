"""Table-level operators: each takes DataFrames and returns a DataFrame whose
plan Spark optimises as a whole. Nothing here collects rows to the Spark driver."""
