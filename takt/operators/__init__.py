"""DataFrame transformations: each takes and returns DataFrames."""
