"""Exact and approximate quantiles over distributed columns.

``F.percentile`` is exact but merges a map of every distinct value on one
task, which does not survive a high-cardinality column at scale.  The exact
quantiles here are computed by selection instead:

1. one aggregate gives each column's count, min, max and a mergeable
   ``percentile_approx`` sketch evaluated just below and just above each
   target rank, which brackets the wanted order statistic;
2. one aggregate counts the rows below each bracket and inside it, which
   checks the bracket and gives the exact rank offset;
3. brackets still holding many distinct values are narrowed by sketching only
   the rows inside them; then the distinct values inside each bracket are
   counted with a grouped aggregate and brought to the driver, bounded by a
   check.  A bracket of many rows but one repeated value costs one row.

Every pass is a partial aggregate, so no task or the driver ever holds a
whole column, and the result is exact whatever the data size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: percentile_approx answers within n / ACCURACY ranks.
ACCURACY = 10_000
# A bracket with at most about this many distinct values is resolved exactly
# from its (value, count) pairs.
MAX_BRACKET_VALUES = 50_000


@dataclass
class _Bracket:
    column: str
    ranks: list[int]            # 0-based order statistics wanted inside
    lo: float
    hi: float
    below: int = 0              # rows strictly below lo
    inside: int = 0             # rows in [lo, hi]
    distinct: int = 0           # approximate distinct values in [lo, hi]
    stats: dict = field(default_factory=dict)


def _interpolate(values: dict[int, float], n: int, p: float) -> float:
    """v(f) + (h - f) * (v(f+1) - v(f)) with h = (n - 1) p, f = floor(h)."""
    h = (n - 1) * p
    f = math.floor(h)
    if f >= n - 1 or h == f:
        return values[min(f, n - 1)]
    return values[f] + (h - f) * (values[f + 1] - values[f])


def _needed_ranks(n: int, p: float) -> list[int]:
    h = (n - 1) * p
    f = math.floor(h)
    return [f] if (h == f or f >= n - 1) else [f, f + 1]


def _count_brackets(df: DataFrame, brackets: list[_Bracket]) -> None:
    """One aggregate: rows below and inside every bracket, and distinct values inside."""
    exprs = []
    for i, b in enumerate(brackets):
        c = F.col(b.column).cast("double")
        within = (c >= F.lit(b.lo)) & (c <= F.lit(b.hi))
        exprs.append(F.count_if(c < F.lit(b.lo)).alias(f"b{i}"))
        exprs.append(F.count_if(within).alias(f"i{i}"))
        exprs.append(F.approx_count_distinct(F.when(within, c), 0.05).alias(f"d{i}"))
    row = df.agg(*exprs).first()
    for i, b in enumerate(brackets):
        b.below, b.inside = int(row[f"b{i}"]), int(row[f"i{i}"])
        b.distinct = int(row[f"d{i}"])


def _valid(b: _Bracket) -> bool:
    return all(b.below <= r < b.below + b.inside for r in b.ranks)


def _narrow(df: DataFrame, b: _Bracket, accuracy: int) -> None:
    """Replace a wide bracket by a narrower one found by sketching its rows."""
    c = F.col(b.column).cast("double")
    inside = df.where((c >= F.lit(b.lo)) & (c <= F.lit(b.hi)))
    m = b.inside
    eps = 3.0 / accuracy + 2.0 / max(m, 1)
    lo_frac = max(0.0, (min(b.ranks) - b.below) / max(m - 1, 1) - eps)
    hi_frac = min(1.0, (max(b.ranks) - b.below) / max(m - 1, 1) + eps)
    row = inside.agg(F.percentile_approx(c, [lo_frac, hi_frac], accuracy).alias("q")).first()
    b.lo, b.hi = float(row["q"][0]), float(row["q"][1])


def order_statistics(df: DataFrame, wanted: dict[str, list[float]],
                     accuracy: int = ACCURACY,
                     max_bracket_values: int = MAX_BRACKET_VALUES) -> dict[str, dict]:
    """Exact count, min, max and linearly interpolated quantiles per column.

    ``wanted`` maps a column to its probabilities.  Returns, per column,
    ``{"count", "min", "max", "quantiles": {p: value}}``; quantiles are None
    when the column has no non-null value.  NaN counts as missing.
    """
    cols = list(wanted)
    eps = 3.0 / accuracy
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        fracs = []
        for p in wanted[c]:
            fracs += [max(0.0, p - eps), min(1.0, p + eps)]
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        if fracs:
            aggs.append(F.percentile_approx(v, fracs, accuracy).alias(f"q{i}"))
    first = df.agg(*aggs).first()

    out: dict[str, dict] = {}
    brackets: list[_Bracket] = []
    owners: dict[str, list[tuple[float, _Bracket]]] = {}
    for i, c in enumerate(cols):
        n = int(first[f"n{i}"])
        out[c] = {"count": n, "min": first[f"lo{i}"], "max": first[f"hi{i}"], "quantiles": {}}
        owners[c] = []
        if n == 0:
            out[c]["quantiles"] = {p: None for p in wanted[c]}
            continue
        sketch = first[f"q{i}"] or []
        for j, p in enumerate(wanted[c]):
            b = _Bracket(c, _needed_ranks(n, p), float(sketch[2 * j]), float(sketch[2 * j + 1]))
            brackets.append(b)
            owners[c].append((p, b))

    if brackets and not _resolve_in_one_pass(df, brackets, max_bracket_values):
        base = df
        _count_brackets(base, brackets)
        bad = [b for b in brackets if not _valid(b)]
        if bad:
            # The sketch missed (tiny data or an unusual merge): use the full range.
            for b in bad:
                b.lo, b.hi = float(out[b.column]["min"]), float(out[b.column]["max"])
            _count_brackets(base, bad)
        for _ in range(8):
            wide = [b for b in brackets if b.distinct > max_bracket_values]
            if not wide:
                break
            saved = [(b.lo, b.hi, b.below, b.inside, b.distinct) for b in wide]
            for b in wide:
                _narrow(base, b, accuracy)
            _count_brackets(base, wide)
            for b, old in zip(wide, saved):
                if not _valid(b):
                    b.lo, b.hi, b.below, b.inside, b.distinct = old
        if any(b.distinct > 2 * max_bracket_values for b in brackets):
            raise RuntimeError("exact quantile brackets did not narrow; data too concentrated")
        _resolve(base, brackets)

    for c in cols:
        n = out[c]["count"]
        for p, b in owners[c]:
            out[c]["quantiles"][p] = _interpolate(b.stats, n, p)
    return out


def _resolve_in_one_pass(df: DataFrame, brackets: list[_Bracket], max_values: int) -> bool:
    """Check every bracket and read off its order statistics in a single aggregate.

    Each row contributes, per bracket, either a "below" marker or its value
    when inside; a grouped count gives the rows below and the (value, count)
    pairs inside.  At most ``max_values`` pairs per bracket are fetched; when
    that is exceeded or a bracket misses its ranks, nothing is decided and the
    caller narrows the brackets first.
    """
    parts = []
    for i, b in enumerate(brackets):
        c = F.col(b.column).cast("double")
        parts.append(F.when(c < F.lit(b.lo), F.struct(F.lit(i).alias("k"),
                                                         F.lit(None).cast("double").alias("v")))
                     .when(c <= F.lit(b.hi), F.struct(F.lit(i).alias("k"), c.alias("v"))))
    hits = (df.select(F.explode(F.array(*parts)).alias("h"))
            .where(F.col("h").isNotNull())
            .select("h.k", "h.v")
            .groupBy("k", "v").count())
    cap = max_values * len(brackets)
    rows = hits.limit(cap + 1).collect()
    if len(rows) > cap:
        return False
    below: dict[int, int] = {}
    per: dict[int, list[tuple[float, int]]] = {}
    for r in rows:
        if r["v"] is None:
            below[r["k"]] = r["count"]
        else:
            per.setdefault(r["k"], []).append((r["v"], r["count"]))
    for i, b in enumerate(brackets):
        b.below = below.get(i, 0)
        b.inside = sum(cnt for _, cnt in per.get(i, []))
        if not _valid(b):
            return False
    for i, b in enumerate(brackets):
        b.stats = _ranks_from_counts(b, sorted(per.get(i, [])))
    return True


def _ranks_from_counts(b: _Bracket, values: list[tuple[float, int]]) -> dict[int, float]:
    pos = b.below
    stats: dict[int, float] = {}
    for v, cnt in values:
        for r in b.ranks:
            if pos <= r < pos + cnt:
                stats[r] = v
        pos += cnt
    return stats


def _resolve(df: DataFrame, brackets: list[_Bracket]) -> None:
    """Count the distinct values inside each bracket and read off the order statistics."""
    parts = []
    for i, b in enumerate(brackets):
        c = F.col(b.column).cast("double")
        parts.append(F.when((c >= F.lit(b.lo)) & (c <= F.lit(b.hi)),
                            F.struct(F.lit(i).alias("k"), c.alias("v"))))
    hits = (df.select(F.explode(F.array(*parts)).alias("h"))
            .where(F.col("h").isNotNull())
            .select("h.k", "h.v")
            .groupBy("k", "v").count())
    rows = hits.collect()
    per: dict[int, list[tuple[float, int]]] = {}
    for r in rows:
        per.setdefault(r["k"], []).append((r["v"], r["count"]))
    for i, b in enumerate(brackets):
        b.stats = _ranks_from_counts(b, sorted(per.get(i, [])))
