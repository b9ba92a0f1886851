"""Plan building blocks that keep ordered and skewed work spread out.

Running maxima, running counts and gap detection need an order over a whole
key (a topic partition, a hot address, one constant key). Sorting each key
in one task does not scale, so these helpers split every key into ordered
buckets, compute within buckets in parallel, and carry the totals of earlier
buckets in from a small per-bucket table.
"""
