"""Resolution-time and satisfaction summaries, overall and per customer sentiment.

A summary of a measure is its mean and its 0.5, 0.75 and 0.9 quantiles over
the non-null values; with no values all four are 0. Exact quantiles are
linearly interpolated (``casebook.operators.quantiles``); the approximate
variant uses one bounded-memory sketch per group and returns observed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.contract import ALL_SEGMENT, SENTIMENTS, require_columns
from casebook.functions.timestamps import resolution_seconds
from casebook.operators.quantiles import DEFAULT_ACCURACY, exact_quantiles

QUANTILES = [0.5, 0.75, 0.9]
QUANTILE_NAMES = ["p50", "p75", "p90"]
METRIC_COLUMNS = ["created_at", "resolved_at", "satisfaction_score", "customer_sentiment"]
MEASURES = ["res_time", "sat_score"]
APPROX_ACCURACY = 10_000


def project_required(df: DataFrame) -> DataFrame:
    """The four columns the metrics need; fails naming every absent one."""
    require_columns(df, METRIC_COLUMNS)
    return df.select(*METRIC_COLUMNS)


def measures(df: DataFrame) -> DataFrame:
    """Per row: sentiment, resolution time in seconds and the score as a number."""
    return project_required(df).select(
        "customer_sentiment",
        resolution_seconds().alias("res_time"),
        F.col("satisfaction_score").cast("double").alias("sat_score"),
    )


def _segments(sentiments: list[str]) -> Column:
    """Each row counts in ``__all__`` and, when its sentiment is known, in that segment."""
    s = F.col("customer_sentiment")
    known = F.when(s.isin(sentiments), s)
    return F.explode(F.filter(F.array(F.lit(ALL_SEGMENT), known), lambda x: x.isNotNull()))


def summarize(
    rows: DataFrame,
    keys: list[str],
    measure_cols: list[str],
    exact: bool = True,
    accuracy: int | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Volume, and per measure: mean, p50, p75, p90 and values used, per group.

    Columns: keys, volume, then ``{m}_avg``, ``{m}_p50``, ``{m}_p75``,
    ``{m}_p90``, ``{m}_rows`` for each measure. Empty measures give 0.
    """
    approx_acc = accuracy or APPROX_ACCURACY
    aggs = [F.count(F.lit(1)).alias("volume")]
    for m in measure_cols:
        aggs += [F.avg(m).alias(f"{m}_avg"), F.count(m).alias(f"{m}_rows")]
        if not exact:
            aggs.append(F.percentile_approx(m, QUANTILES, approx_acc).alias(f"{m}_q"))
    base = rows.groupBy(*keys).agg(*aggs)
    if not exact:
        out = base.select(*keys, "volume", *[
            c for m in measure_cols for c in (
                F.col(f"{m}_avg"),
                *[F.col(f"{m}_q")[i].alias(f"{m}_{QUANTILE_NAMES[i]}") for i in range(len(QUANTILES))],
                F.col(f"{m}_rows"),
            )
        ])
    else:
        q = exact_quantiles(rows, keys, measure_cols, QUANTILES, QUANTILE_NAMES,
                            accuracy or DEFAULT_ACCURACY, max_groups)
        q = q.drop(*[f"{m}_n" for m in measure_cols])
        out = base.join(F.broadcast(q) if max_groups is not None else q, keys, "left")
    figures = [f"{m}_{s}" for m in measure_cols for s in ["avg", *QUANTILE_NAMES]]
    return out.select(
        *keys, F.col("volume").cast("bigint").alias("volume"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in figures],
        *[F.col(f"{m}_rows").cast("bigint").alias(f"{m}_rows") for m in measure_cols],
    )


def with_overall(summary: DataFrame) -> DataFrame:
    """Give an empty table its overall row too, with all figures 0."""
    overall = summary.sparkSession.range(1).select(F.lit(ALL_SEGMENT).alias("segment"))
    figures = [F.coalesce(F.col(c), F.lit(0).cast(kind)).alias(c) for c, kind in summary.dtypes if c != "segment"]
    return summary.join(overall, "segment", "full_outer").select("segment", *figures)


def analysis(df: DataFrame, exact: bool = True, sentiments: list[str] | None = None,
             accuracy: int | None = None) -> DataFrame:
    """Segment ``__all__`` over every row plus one segment per known sentiment present.

    Columns: segment, volume, res_time_{avg,p50,p75,p90}, sat_score_{...},
    res_time_rows, sat_score_rows.
    """
    sentiments = SENTIMENTS if sentiments is None else sentiments
    rows = measures(df).select(_segments(sentiments).alias("segment"), *MEASURES)
    # Segments are the fixed sentiments plus the overall one: a proven bound.
    return with_overall(summarize(rows, ["segment"], MEASURES, exact=exact, accuracy=accuracy, max_groups=len(sentiments) + 1))


def ticket_analysis(df: DataFrame, exact: bool = True) -> DataFrame:
    """The analysis in its published shape (without the per-measure row counts)."""
    a = analysis(df, exact=exact)
    return a.select("segment", "volume", *[f"{m}_{s}" for m in MEASURES for s in ["avg", *QUANTILE_NAMES]])


def measure_summary(df: DataFrame, measure: str, exact: bool = True) -> DataFrame:
    """One row over all rows: avg, p50, p75, p90 and rows_aggregated of one measure."""
    rows = measures(df).select(F.lit(ALL_SEGMENT).alias("segment"), measure)
    s = with_overall(summarize(rows, ["segment"], [measure], exact=exact, max_groups=1))
    return s.select(*[F.col(f"{measure}_{x}").alias(x) for x in ["avg", *QUANTILE_NAMES]],
                    F.col(f"{measure}_rows").alias("rows_aggregated"))


def measure_by_sentiment(df: DataFrame, measure: str, exact: bool = True,
                         sentiments: list[str] | None = None, accuracy: int | None = None) -> DataFrame:
    """One row per known sentiment present: volume, avg, p50, p75, p90 of one measure."""
    sentiments = SENTIMENTS if sentiments is None else sentiments
    rows = measures(df).where(F.col("customer_sentiment").isin(sentiments)).select(
        F.col("customer_sentiment"), measure)
    s = summarize(rows, ["customer_sentiment"], [measure], exact=exact, accuracy=accuracy,
                  max_groups=len(sentiments))
    return s.select("customer_sentiment", "volume",
                    *[F.col(f"{measure}_{x}").alias(x) for x in ["avg", *QUANTILE_NAMES]])


def metrics_flatten(result: DataFrame) -> DataFrame:
    """Dotted metric keys with their values as doubles, from an analysis result.

    ``res_time_all.P75`` style keys for the overall segment (P75 capitalised),
    ``res_time_by_senti.<s>.volume`` and ``res_time_by_senti.<s>.res_time.p50``
    style keys per sentiment; the same under ``sat_score``.
    """
    key_of = {"avg": "avg", "p50": "p50", "p75": "P75", "p90": "p90"}
    is_all = F.col("segment") == ALL_SEGMENT
    entries = []
    for m in MEASURES:
        for stat, shown in key_of.items():
            entries.append(F.when(is_all, F.struct(
                F.lit(f"{m}_all.{shown}").alias("metric"), F.col(f"{m}_{stat}").alias("value"))))
            entries.append(F.when(~is_all, F.struct(
                F.concat(F.lit(f"{m}_by_senti."), F.col("segment"), F.lit(f".{m}.{shown}")).alias("metric"),
                F.col(f"{m}_{stat}").alias("value"))))
        entries.append(F.when(~is_all, F.struct(
            F.concat(F.lit(f"{m}_by_senti."), F.col("segment"), F.lit(".volume")).alias("metric"),
            F.col("volume").cast("double").alias("value"))))
    return (result.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
            .select("e.metric", "e.value"))


def metrics_document(result: DataFrame) -> DataFrame:
    """The analysis as one JSON object in one row (column ``json``).

    ``{res_time_all: {avg, p50, P75, p90}, sat_score_all: {...},
    res_time_by_senti: {s: {volume, res_time: {...}}}, sat_score_by_senti: {...}}``;
    durations are seconds.
    """
    def four(m: str) -> Column:
        return F.struct(
            F.col(f"{m}_avg").alias("avg"), F.col(f"{m}_p50").alias("p50"),
            F.col(f"{m}_p75").alias("P75"), F.col(f"{m}_p90").alias("p90"))

    is_all = F.col("segment") == ALL_SEGMENT
    per = result.select(
        F.when(is_all, four("res_time")).alias("ra"),
        F.when(is_all, four("sat_score")).alias("sa"),
        F.when(~is_all, F.struct(F.col("segment").alias("k"), F.struct(
            F.col("volume").alias("volume"), four("res_time").alias("res_time")).alias("v"))).alias("rs"),
        F.when(~is_all, F.struct(F.col("segment").alias("k"), F.struct(
            F.col("volume").alias("volume"), four("sat_score").alias("sat_score")).alias("v"))).alias("ss"),
    )
    zero = F.struct(*[F.lit(0.0).alias(k) for k in ["avg", "p50", "P75", "p90"]])
    # One row per segment at most (seven here), so gathering them is bounded.
    doc = per.agg(
        F.coalesce(F.first("ra", ignorenulls=True), zero).alias("res_time_all"),
        F.coalesce(F.first("sa", ignorenulls=True), zero).alias("sat_score_all"),
        F.map_from_entries(F.array_sort(F.collect_list("rs"))).alias("res_time_by_senti"),
        F.map_from_entries(F.array_sort(F.collect_list("ss"))).alias("sat_score_by_senti"),
    )
    return doc.select(F.to_json(F.struct("res_time_all", "sat_score_all", "res_time_by_senti",
                                         "sat_score_by_senti")).alias("json"))
