"""DataFrame transforms: each takes and returns DataFrames, batch or stream."""
