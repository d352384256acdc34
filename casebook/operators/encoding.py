"""Categorical dictionaries and the encoders built on them.

A dictionary lists a column's distinct non-null values in order of first
appearance in creation order, so indices do not depend on how rows happen to
be partitioned. A dictionary may be as large as its table: ``look_up`` joins
rows with it by value. Only feature vectors, whose width it sets, need it on
the driver, after a check of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casebook.contract import BOOLEAN_FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGETS, domain_text
from casebook.operators.ordering import with_global_position

UNKNOWN = "unknown"
MAX_DICTIONARY_ROWS = 1_000_000
#: Values that make up at least one in this many are broadcast, so there are at most as many of them.
FREQUENT = 100_000
DICTIONARY_COLUMNS = CATEGORICAL_FEATURES + TARGETS

# Creation order as one sortable key: created_at ascending with nulls last,
# then ticket_id, then updated_at ascending with nulls last.
def first_seen_key() -> Column:
    return F.struct(
        F.col("created_at").isNull().alias("a"), F.col("created_at").alias("b"),
        F.col("ticket_id").alias("c"),
        F.col("updated_at").isNull().alias("d"), F.col("updated_at").alias("e"),
    )


def category_dictionary(df: DataFrame, columns: list[str] | None = None, needs_unknown: bool = False) -> DataFrame:
    """Per column and distinct value: ``index`` by first appearance, ``num_classes`` and its number of ``rows``.

    Values compare exactly (integers as decimal text). ``needs_unknown``
    appends ``unknown`` as the last index where it is not already a value.
    The first appearance is a ``min`` aggregate per (column, value), combined
    map-side, and values are numbered by ranges, so neither a column's rows
    nor its values meet in one task.
    """
    columns = DICTIONARY_COLUMNS if columns is None else columns
    long = df.select(first_seen_key().alias("k"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), domain_text(c).alias("value")) for c in columns
    ])).alias("cv")).select("k", "cv.column", "cv.value").where(F.col("value").isNotNull())
    firsts = long.groupBy("column", "value").agg(F.min("k").alias("k"), F.count(F.lit(1)).alias("rows"))
    placed = with_global_position(firsts, [F.col("column"), F.col("k"), F.col("value")])
    extra = F.max((F.col("value") == UNKNOWN).cast("int")) == 0 if needs_unknown else F.lit(False)
    blocks = placed.groupBy("column").agg(
        F.min("position").alias("first"), F.count(F.lit(1)).cast("int").alias("n"), extra.alias("extra"))
    classes = (F.col("n") + F.col("extra").cast("int")).alias("num_classes")
    indexed = placed.join(F.broadcast(blocks), "column").select(  # one row for each column
        "column", "value", (F.col("position") - F.col("first")).cast("int").alias("index"), classes, "rows")
    if not needs_unknown:
        return indexed
    return indexed.union(blocks.where("extra").select(
        "column", F.lit(UNKNOWN), "n", classes, F.lit(0).cast("long")))


def look_up(rows: DataFrame, dictionary: DataFrame, entry: str) -> DataFrame:
    """Add the dictionary's ``entry`` for each row's ``column`` and ``value``; null where it has none.

    Frequent values are looked up in a broadcast table of at most ``FREQUENT`` rows, so they burden
    no single task; only rows with other values are shuffled to meet theirs.
    """
    total = dictionary.agg(F.sum("rows")).first()[0] or 0
    frequent = F.col("rows") * FREQUENT >= total
    keys = ["column", "value"]
    near = dictionary.where(frequent).select(*keys, entry)
    rare = dictionary.where(~frequent).select(*keys, entry)
    found = rows.join(F.broadcast(near), keys, "left")
    if rare.isEmpty():
        return found
    missed = F.col(entry).isNull() & F.col("value").isNotNull()
    return found.where(~missed).unionByName(found.where(missed).drop(entry).join(rare, keys, "left"))


def with_slots(dictionary: DataFrame) -> DataFrame:
    """Add ``slot``: the columns' blocks of values laid end to end, in alphabetical order of the columns."""
    earlier = Window.orderBy("column").rowsBetween(Window.unboundedPreceding, -1)  # one row for each column
    offsets = dictionary.groupBy("column").agg(F.max("num_classes").alias("n")).select(
        "column", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return dictionary.join(F.broadcast(offsets), "column").withColumn(
        "slot", (F.col("offset") + F.col("index")).cast("int")).drop("offset")


def collect_dictionaries(dictionary: DataFrame, limit: int = MAX_DICTIONARY_ROWS) -> dict[str, list[str]]:
    """Bring a dictionary to the driver as ``{column: [values by index]}`` after a size check."""
    n = dictionary.count()
    if n > limit:
        raise ValueError(f"dictionary has {n} values, more than {limit}")
    out: dict[str, list[tuple[int, str]]] = {}
    for r in dictionary.select("column", "value", "index").collect():
        out.setdefault(r["column"], []).append((r["index"], r["value"]))
    return {c: [v for _, v in sorted(vals)] for c, vals in out.items()}


def lookup_map(values: list[str]) -> Column:
    """A literal map value -> index."""
    if not values:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])


def sanitize(column: str, values: list[str], handle_unknown: bool = True) -> Column:
    """The value as text when it is in the dictionary; otherwise ``unknown`` or an error.

    Unseen and null values map to ``unknown`` when the dictionary has it and
    ``handle_unknown`` is on; otherwise they raise.
    """
    v = domain_text(column)
    seen = v.isNotNull() & v.isin(values)
    if handle_unknown and UNKNOWN in values:
        return F.when(seen, v).otherwise(F.lit(UNKNOWN))
    return F.when(seen, v).otherwise(
        F.raise_error(F.concat(F.lit(f"value not in the dictionary of {column}: "),
                               F.coalesce(v, F.lit("null")))).cast("string"))


def ordinal(column: str, values: list[str]) -> Column:
    """0-based dictionary index of the column's value; null for null or unseen values."""
    return F.try_element_at(lookup_map(values), domain_text(column))


def one_hot_blocks(dictionaries: dict[str, list[str]], columns: list[str] | None = None) -> list[tuple[str, int, int]]:
    """(column, offset, width) of each one-hot block, columns in alphabetical order."""
    columns = CATEGORICAL_FEATURES if columns is None else columns
    blocks, offset = [], 0
    for c in sorted(col for col in columns if col in dictionaries):
        width = len(dictionaries[c])
        blocks.append((c, offset, width))
        offset += width
    return blocks


def encode_bool(columns: list[str] | None = None) -> list[Column]:
    """Each boolean feature as 1 or 0; a null is an error naming its column."""
    columns = BOOLEAN_FEATURES if columns is None else columns
    return [F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null in boolean feature {c}")).cast("int"))
            .otherwise(F.col(c).cast("int")).alias(c) for c in columns]


def fill_numeric(columns: list[str] | None = None) -> list[Column]:
    """Each numeric feature as a double with null or NaN replaced by 0.0; no scaling."""
    columns = NUMERIC_FEATURES if columns is None else columns
    out = []
    for c in columns:
        x = F.col(c).cast("double")
        out.append(F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x).alias(c))
    return out
