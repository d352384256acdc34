"""Row-level quality checks, the cleaned table and the quality report.

Every check is a boolean column expression that is never null, so all four
flags are computed in one projection over one scan, with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from casebook.contract import (
    FIELD_NAMES,
    FIELD_TYPES,
    LIST_FIELDS,
    OPTIONAL_FIELDS,
    RANGE_RULES,
    TIMESTAMP_FIELDS,
    domain_text,
)

FLAG_COLUMNS = ["invalid_schema", "invalid_timing", "missing_row", "invalid_business"]

# A lookup used as the build side of a broadcast join must stay this small.
MAX_BROADCAST_LOOKUP_ROWS = 1_000_000


def any_true(exprs: list[Column]) -> Column:
    """True when any expression is true; never null.

    Long lists go through an array, whose elements code generation can split
    into separate methods; one long OR chain would exceed the method size
    limit and push the whole stage out of generated code.
    """
    if not exprs:
        return F.lit(False)
    if len(exprs) <= 8:
        return F.coalesce(reduce(lambda a, b: a | b, exprs), F.lit(False))
    return F.array_contains(F.array(*[F.coalesce(e, F.lit(False)) for e in exprs]), True)


def _range_bad(field: str) -> Column | None:
    if field not in RANGE_RULES:
        return None
    lo, hi = RANGE_RULES[field]
    c = F.col(field)
    bad = []
    if isinstance(FIELD_TYPES[field], T.DoubleType):
        bad.append(F.isnan(c))
    if lo is not None:
        bad.append(c < F.lit(lo))
    if hi is not None:
        bad.append(c > F.lit(hi))
    return reduce(lambda a, b: a | b, bad)


def has_null_item(arr: Column) -> Column:
    """True when an array holds a null item.

    Joining with and without a null replacement differs exactly when an item
    is null; unlike a lambda this stays inside whole-stage code generation.
    """
    return F.length(F.array_join(arr, "", "\u0001")) > F.length(F.array_join(arr, ""))


def schema_rules(columns: list[str], domains: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """Per contract field present in ``columns``: (field, rule name or null).

    The rule is the first broken one in the order required, enum, range,
    item; null when the field is fine. An absent contract column reports
    ``required`` and an extra column ``extra`` on every row.
    """
    present = set(columns)
    out: list[tuple[str, Column]] = []
    for f in FIELD_NAMES:
        if f not in present:
            out.append((f, F.lit("required")))
            continue
        c = F.col(f)
        branches: list[tuple[Column, str]] = []
        if f not in TIMESTAMP_FIELDS and f not in OPTIONAL_FIELDS:
            branches.append((c.isNull(), "required"))
        if f in domains:
            branches.append((c.isNotNull() & ~domain_text(f).isin(domains[f]), "enum"))
        rng = _range_bad(f)
        if rng is not None:
            branches.append((c.isNotNull() & rng, "range"))
        if f in LIST_FIELDS:
            branches.append((c.isNotNull() & has_null_item(c), "item"))
        if not branches:
            continue
        expr = None
        for cond, name in branches:
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        out.append((f, expr))
    for extra in columns:
        if extra not in FIELD_NAMES:
            out.append((extra, F.lit("extra")))
    return out


def schema_flag(df: DataFrame, domains: dict[str, list[str]], columns: list[str] | None = None) -> Column:
    """True when a row breaks the contract (see ``schema_rules``).

    ``columns`` is the table's column set (default: all of ``df``), so that
    helper columns added for bookkeeping do not count as extra fields.
    """
    return any_true([rule.isNotNull() for _, rule in schema_rules(columns or df.columns, domains)])


def schema_violations(df: DataFrame, domains: dict[str, list[str]], keep=("ticket_id", "updated_at"),
                      columns: list[str] | None = None) -> DataFrame:
    """One row per broken field of each failing row: ``keep`` columns, field, rule."""
    rules = schema_rules(columns or df.columns, domains)
    found = F.filter(
        F.array(*[F.struct(F.lit(f).alias("field"), rule.alias("rule")) for f, rule in rules]),
        lambda s: s["rule"].isNotNull(),
    )
    return (df.select(*[F.col(k) for k in keep if k in df.columns], F.explode(found).alias("v"))
            .select(*[k for k in keep if k in df.columns], F.col("v.field").alias("field"), F.col("v.rule").alias("rule")))


def timing_flag() -> Column:
    """True when resolved < created, updated < created or resolved < updated.

    Equal times pass; a comparison with a null is false.
    """
    created, updated, resolved = F.col("created_at"), F.col("updated_at"), F.col("resolved_at")
    return any_true([resolved < created, updated < created, resolved < updated])


def missing_flag(df: DataFrame, required_only: bool = False) -> Column:
    """True when a contract column is null or ``resolution_time_hours`` is NaN.

    Empty strings and lists, and lists holding a null item, are present.
    With ``required_only`` the two optional fields are ignored.
    """
    cols = [c for c in FIELD_NAMES if c in df.columns]
    if required_only:
        cols = [c for c in cols if c not in OPTIONAL_FIELDS]
    exprs = [F.col(c).isNull() for c in cols]
    if "resolution_time_hours" in cols:
        exprs.append(F.isnan(F.col("resolution_time_hours")))
    return any_true(exprs)


def business_flag(rules: dict[str, Column] | None = None) -> Column:
    """OR of caller-supplied named rules; a null rule result counts as false.

    With no rules nothing is flagged.
    """
    if not rules:
        return F.lit(False)
    return any_true([F.coalesce(r, F.lit(False)) for r in rules.values()])


def checked_lookup(lookup: DataFrame, name: str, limit: int = MAX_BROADCAST_LOOKUP_ROWS) -> DataFrame:
    """Mark a fixed lookup table for broadcast after checking its size."""
    n = lookup.count()
    if n > limit:
        raise ValueError(f"{name} has {n} rows; a broadcast lookup may hold at most {limit}")
    return F.broadcast(lookup)


def with_hierarchy_flag(df: DataFrame, category_tree: DataFrame, out: str = "invalid_hierarchy") -> DataFrame:
    """Flag rows whose subcategory is not listed under their category.

    Both values must be non-null to be flagged; comparison is exact. The tree
    is a fixed lookup, broadcast after a size check, so the ticket side is
    never shuffled.
    """
    pairs = checked_lookup(
        category_tree.select(F.col("subcategory").alias("_t_sub"), F.col("category").alias("_t_cat"))
        .distinct().withColumn("_t_hit", F.lit(True)),
        "category_tree",
    )
    joined = df.join(
        pairs,
        (df["subcategory"] == pairs["_t_sub"]) & (df["category"] == pairs["_t_cat"]),
        "left",
    )
    flag = F.col("category").isNotNull() & F.col("subcategory").isNotNull() & F.col("_t_hit").isNull()
    return joined.withColumn(out, flag).drop("_t_sub", "_t_cat", "_t_hit")


def with_flags(
    df: DataFrame,
    domains: dict[str, list[str]],
    business_rules: dict[str, Column] | None = None,
    required_only_missing: bool = False,
) -> DataFrame:
    """Add the four quality flags to every row, in one projection."""
    return df.select(
        "*",
        schema_flag(df, domains).alias("invalid_schema"),
        timing_flag().alias("invalid_timing"),
        missing_flag(df, required_only_missing).alias("missing_row"),
        business_flag(business_rules).alias("invalid_business"),
    )


def any_flag() -> Column:
    return any_true([F.col(c) for c in FLAG_COLUMNS])


def clean_rows(flagged: DataFrame, keep_columns: list[str]) -> DataFrame:
    """Rows with no flag set, unchanged; repeated rows stay as often as they occur."""
    return flagged.where(~any_flag()).select(*keep_columns)


def clean_dataset(df: DataFrame, domains: dict[str, list[str]], required_only: bool = False,
                  business_rules: dict[str, Column] | None = None) -> DataFrame:
    """The cleaned table: rows passing the schema, timing, missing and business checks.

    ``required_only`` ignores nulls in the two optional fields for the
    missing-value check, which keeps valid open or unescalated requests.
    """
    return clean_rows(with_flags(df, domains, business_rules, required_only), df.columns)


def quality_counts(flagged: DataFrame) -> DataFrame:
    """One row: rows evaluated and rows carrying each flag, plus clean rows."""
    return flagged.agg(
        F.count(F.lit(1)).alias("rows_evaluated"),
        *[F.count_if(F.col(c)).alias(c) for c in FLAG_COLUMNS],
        F.count_if(~any_flag()).alias("clean_rows"),
    )


def first_failures(flagged: DataFrame, flag: str, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    """The first ``k`` rows carrying ``flag`` in ``order``, ranked 1..k, with the flagged count.

    A report, so the limit is the feature: ``orderBy().limit()`` runs as a
    per-partition top-k merged into one small result. With no flagged row the
    result is a single row with rank 0.
    """
    hits = flagged.where(F.col(flag))
    top = hits.orderBy(*order).limit(k).select(*cols)
    ranked = top.withColumn("_one", F.lit(1)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("_one").orderBy(*order)))
    total = hits.agg(F.count(F.lit(1)).alias("flagged_count")).withColumn("_one", F.lit(1))
    out = total.join(ranked, "_one", "left")
    return out.select(
        F.coalesce(F.col("rank"), F.lit(0)).cast("int").alias("rank"),
        *cols,
        F.col("flagged_count"),
        (F.col("flagged_count") == 0).alias("passed"),
    )


def filter_category(df: DataFrame, category: str) -> DataFrame:
    """Rows of one category, by exact match."""
    return df.where(F.col("category") == F.lit(category))
