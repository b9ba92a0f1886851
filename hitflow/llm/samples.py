"""Bounded, repeatable samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each value of ``label`` (all, if fewer),
    chosen by a hash of ``key``: reruns give the same rows. The number of
    distinct labels is taken to be small."""
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for r in counts if r[0] is not None
                            for x in (r[0], min(1.0, per_label / r["count"]))])
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < shares[F.col(label)])
