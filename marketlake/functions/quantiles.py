"""Exact medians of numeric columns by distributed histogram refinement.

Spark's exact ``median`` merges a count of every distinct value into one
task, which does not scale to columns with many distinct values.  Here each
pass is one scan that aggregates the values still in play into at most
``buckets`` range buckets per column (count, min and max, combined map-side);
only those bucket rows reach the driver.  The bucket that holds the middle
rank becomes the next range, so the range shrinks by about ``buckets`` per
pass and the exact middle values are known after a few passes.  The smallest
and the greatest value of a range always fall into different buckets, so
every pass leaves fewer values in play and the search ends by itself.  Several
columns are refined in the same scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class _Target:
    """State of one column: the middle ranks and the range known to hold them."""

    name: str
    n: int
    lo: float
    hi: float
    below: int = 0  # values strictly below lo
    ranks: tuple[int, int] = (0, 0)
    found: dict = field(default_factory=dict)  # rank -> value

    def open_ranks(self) -> list[int]:
        return [r for r in sorted(set(self.ranks)) if r not in self.found]


def _values(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (column, non-null value), NaN counting as missing."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v"))
                for c in cols
            ]
        )
    ).alias("cell")
    return (
        df.select(stacked)
        .select("cell.name", "cell.v")
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    )


def exact_medians(
    df: DataFrame, cols: list[str], buckets: int = 4096
) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values when the
    count is even); None for a column without non-null values."""
    if not cols:
        return {}
    values = _values(df, cols)
    stats = values.groupBy("name").agg(
        F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    targets: dict[str, _Target] = {}
    for row in stats.collect():
        n = int(row["n"])
        targets[row["name"]] = _Target(
            row["name"], n, float(row["lo"]), float(row["hi"]), ranks=((n - 1) // 2, n // 2)
        )

    while True:
        open_targets = [t for t in targets.values() if t.open_ranks()]
        for t in open_targets:
            if t.lo == t.hi:
                for r in t.open_ranks():
                    t.found[r] = t.lo
        open_targets = [t for t in open_targets if t.open_ranks()]
        if not open_targets:
            break
        _refine(values, open_targets, buckets)

    medians: dict[str, float | None] = {c: None for c in cols}
    for name, t in targets.items():
        a, b = t.ranks
        medians[name] = (t.found[a] + t.found[b]) / 2.0
    return medians


def _in_range(t: _Target):
    return (F.col("name") == F.lit(t.name)) & F.col("v").between(F.lit(t.lo), F.lit(t.hi))


def _refine(values: DataFrame, targets: list[_Target], buckets: int) -> None:
    cond = None
    bucket = None
    for t in targets:
        width = t.hi - t.lo
        if math.isfinite(width):
            share = (F.col("v") - F.lit(t.lo)) / F.lit(width)
            b = F.least(F.lit(buckets - 1), F.floor(share * F.lit(buckets))).cast("long")
        else:
            # The range is too wide for a difference: halve it at zero, with
            # its ends apart.
            b = F.when(F.col("v") == F.lit(t.lo), 0).when(F.col("v") == F.lit(t.hi), 3).when(F.col("v") < 0, 1).otherwise(2).cast("long")
        sel = _in_range(t)
        cond = sel if cond is None else (cond | sel)
        bucket = F.when(sel, b) if bucket is None else bucket.when(sel, b)
    hist = (
        values.where(cond)
        .groupBy("name", bucket.alias("b"))
        .agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    )
    rows: dict[str, list] = {}
    for row in hist.collect():
        rows.setdefault(row["name"], []).append(row)
    for t in targets:
        _narrow(t, sorted(rows.get(t.name, []), key=lambda r: r["b"]))


def _narrow(t: _Target, hist: list) -> None:
    """Pick the bucket holding the lowest open rank and resolve what it can."""
    start = t.below
    located = []
    for row in hist:
        end = start + int(row["n"])
        located.append((start, end, row))
        start = end
    for r in t.open_ranks():
        for s, e, row in located:
            if s <= r < e:
                # The first value of a bucket is its min, the last its max.
                if r == s or row["lo"] == row["hi"]:
                    t.found[r] = float(row["lo"])
                elif r == e - 1:
                    t.found[r] = float(row["hi"])
                break
    remaining = t.open_ranks()
    if not remaining:
        return
    r = remaining[0]
    for s, e, row in located:
        if s <= r < e:
            t.below, t.lo, t.hi = s, float(row["lo"]), float(row["hi"])
            return
