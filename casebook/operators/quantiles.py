"""Exact, linearly interpolated quantiles per group, without holding a group in one task.

``percentile`` keeps every distinct value of a group in one buffer, which for
an "all rows" group means every distinct value of the table on one executor.
Here each group is first bracketed with an approximate sketch: for every
requested probability ``q`` the values between the sketch's estimates at
``q - margin`` and ``q + margin`` are the only candidates, and the rows
below the lower fence collapse into one counted bucket. An exact rank
within the candidates then picks the neighbouring order statistics, which are
interpolated at position ``q * (n - 1)``.

The sketch's rank error is at most ``n / accuracy``; the fences sit
``3 / accuracy`` away from ``q`` so the target ranks always fall inside the
bracket. Groups with at most ``4 * accuracy`` values skip the sketch and rank
all their values. A bracket that misses its rank raises instead of returning
a wrong figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

INF = float("inf")
DEFAULT_ACCURACY = 50_000


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    values: list[str],
    probs: list[float],
    names: list[str],
    accuracy: int = DEFAULT_ACCURACY,
    max_groups: int | None = None,
) -> DataFrame:
    """Per group of ``keys`` and value column ``v``: ``{v}_n`` and ``{v}_{name}`` per probability.

    All value columns share two passes over ``df``: one aggregate for the
    counts and fences, one for the bracketed ranks. Nulls and NaN are
    skipped; a group without values gets null figures, which callers fill.
    A caller that knows the number of groups is bounded passes
    ``max_groups``: the per-group fences (one row per group) are then
    broadcast, so the value rows keep their scan partitioning and are never
    gathered by group.
    """
    if len(probs) != len(names):
        raise ValueError("one name per probability")
    m = len(probs)
    margin = 3.0 / accuracy
    lo_p = [max(0.0, q - margin) for q in probs]
    hi_p = [min(1.0, q + margin) for q in probs]
    vcols = [f"_v{j}" for j in range(len(values))]

    vals = df.select(*keys, *[
        F.when(~F.isnan(F.col(v).cast("double")), F.col(v).cast("double")).alias(c) for v, c in zip(values, vcols)])

    aggs = []
    for j, c in enumerate(vcols):
        aggs += [F.count(c).alias(f"_n{j}"), F.percentile_approx(c, lo_p + hi_p, accuracy).alias(f"_f{j}")]
    stats = vals.groupBy(*keys).agg(*aggs)
    fences = []
    for j in range(len(vcols)):
        small = F.col(f"_n{j}") <= F.lit(4 * accuracy)
        fences += [F.when(small, F.lit(-INF)).otherwise(F.col(f"_f{j}")[i]).alias(f"_lo{j}_{i}") for i in range(m)]
        fences += [F.when(small, F.lit(INF)).otherwise(F.col(f"_f{j}")[m + i]).alias(f"_hi{j}_{i}") for i in range(m)]
    stats = stats.select(*keys, *[f"_n{j}" for j in range(len(vcols))], *fences)
    if max_groups is not None:
        stats = F.broadcast(stats)

    # Each value, per measure and probability: below the bracket (collapsed to
    # a null value), inside it (kept), or above it or null (dropped).
    tagged = vals.join(stats, keys)
    per_q = F.explode(F.array(*[
        F.struct(
            F.lit(j).alias("mi"),
            F.lit(i).alias("qi"),
            F.col(f"_n{j}").alias("n"),
            F.when(F.col(c) >= F.col(f"_lo{j}_{i}"), F.col(c)).alias("cv"),
            (F.col(c).isNotNull() & (F.col(c) <= F.col(f"_hi{j}_{i}"))).alias("keep"),
        )
        for j, c in enumerate(vcols) for i in range(m)
    ])).alias("t")
    cand = (tagged.select(*keys, per_q)
            .where(F.col("t.keep"))
            .select(*keys, "t.mi", "t.qi", "t.n", "t.cv")
            .groupBy(*keys, "mi", "qi", "n", "cv").agg(F.count(F.lit(1)).alias("_c")))

    w = (Window.partitionBy(*keys, "mi", "qi").orderBy(F.col("cv").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = cand.withColumn("_end", F.sum("_c").over(w)).withColumn("_start", F.col("_end") - F.col("_c"))

    q_of = F.element_at(F.array(*[F.lit(float(q)) for q in probs]), F.col("qi") + 1)
    pos = q_of * (F.col("n") - 1).cast("double")
    k_lo = F.floor(pos)
    k_hi = F.ceil(pos)

    def covers(k):
        return (F.col("_start") <= k) & (k < F.col("_end"))

    def pick(k):
        return F.max(F.when(covers(k), F.struct(F.col("cv").isNotNull().alias("ok"), F.col("cv").alias("v"))))

    picked = ranked.groupBy(*keys, "mi", "qi", "n").agg(
        pick(k_lo).alias("_lo"), pick(k_hi).alias("_hi"), F.first(pos - k_lo).alias("_d"))
    ok = F.coalesce(F.col("_lo.ok") & F.col("_hi.ok"), F.lit(False))
    lo_v, hi_v = F.col("_lo.v"), F.col("_hi.v")
    result = F.when(ok, lo_v + F.col("_d") * (hi_v - lo_v)).otherwise(
        F.raise_error(F.lit("quantile bracket missed its rank; raise the accuracy")).cast("double"))
    picked = picked.select(*keys, "mi", "qi", "n", result.alias("_q"))

    figures = []
    for j, v in enumerate(values):
        figures.append(F.max(F.when(F.col("mi") == j, F.col("n"))).alias(f"{v}_n"))
        figures += [F.max(F.when((F.col("mi") == j) & (F.col("qi") == i), F.col("_q"))).alias(f"{v}_{names[i]}")
                    for i in range(m)]
    return picked.groupBy(*keys).agg(*figures)
