"""The ticket contract: the 60 fields, their Spark types, roles and rules.

Everything that validates, encodes or serialises requests reads its column
lists from here, so the contract is declared once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 60 ticket fields in contract order, with their Spark types.
TICKET_FIELDS: list[tuple[str, T.DataType]] = [
    ("ticket_id", T.StringType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("resolved_at", T.TimestampType()),
    ("customer_id", T.StringType()),
    ("organization_id", T.StringType()),
    ("customer_tier", T.StringType()),
    ("product", T.StringType()),
    ("product_version", T.StringType()),
    ("product_module", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("priority", T.StringType()),
    ("severity", T.StringType()),
    ("channel", T.StringType()),
    ("subject", T.StringType()),
    ("description", T.StringType()),
    ("error_logs", T.StringType()),
    ("stack_trace", T.StringType()),
    ("customer_sentiment", T.StringType()),
    ("previous_tickets", T.LongType()),
    ("resolution", T.StringType()),
    ("resolution_code", T.StringType()),
    ("resolution_time_hours", T.DoubleType()),
    ("resolution_attempts", T.LongType()),
    ("agent_id", T.StringType()),
    ("agent_experience_months", T.LongType()),
    ("agent_specialization", T.StringType()),
    ("agent_actions", T.ArrayType(T.StringType())),
    ("escalated", T.BooleanType()),
    ("escalation_reason", T.StringType()),
    ("transferred_count", T.LongType()),
    ("satisfaction_score", T.LongType()),
    ("feedback_text", T.StringType()),
    ("resolution_helpful", T.BooleanType()),
    ("tags", T.ArrayType(T.StringType())),
    ("related_tickets", T.ArrayType(T.StringType())),
    ("kb_articles_viewed", T.ArrayType(T.StringType())),
    ("kb_articles_helpful", T.ArrayType(T.StringType())),
    ("environment", T.StringType()),
    ("account_age_days", T.LongType()),
    ("account_monthly_value", T.LongType()),
    ("similar_issues_last_30_days", T.LongType()),
    ("product_version_age_days", T.LongType()),
    ("known_issue", T.BooleanType()),
    ("bug_report_filed", T.BooleanType()),
    ("resolution_template_used", T.StringType()),
    ("auto_suggested_solutions", T.ArrayType(T.StringType())),
    ("auto_suggestion_accepted", T.BooleanType()),
    ("ticket_text_length", T.LongType()),
    ("response_count", T.LongType()),
    ("attachments_count", T.LongType()),
    ("contains_error_code", T.BooleanType()),
    ("contains_stack_trace", T.BooleanType()),
    ("business_impact", T.StringType()),
    ("affected_users", T.LongType()),
    ("weekend_ticket", T.BooleanType()),
    ("after_hours", T.BooleanType()),
    ("language", T.StringType()),
    ("region", T.StringType()),
]

FIELD_NAMES: list[str] = [name for name, _ in TICKET_FIELDS]
FIELD_TYPES: dict[str, T.DataType] = dict(TICKET_FIELDS)
TICKET_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TICKET_FIELDS])

TIMESTAMP_FIELDS = ["created_at", "updated_at", "resolved_at"]
OPTIONAL_FIELDS = ["escalation_reason", "resolution_template_used"]
REQUIRED_FIELDS = [f for f in FIELD_NAMES if f not in OPTIONAL_FIELDS]
LIST_FIELDS = [n for n, t in TICKET_FIELDS if isinstance(t, T.ArrayType)]
LONG_FIELDS = [n for n, t in TICKET_FIELDS if isinstance(t, T.LongType)]
DOUBLE_FIELDS = [n for n, t in TICKET_FIELDS if isinstance(t, T.DoubleType)]
BOOLEAN_FIELDS = [n for n, t in TICKET_FIELDS if isinstance(t, T.BooleanType)]
STRING_FIELDS = [n for n, t in TICKET_FIELDS if isinstance(t, T.StringType)]

# Inclusive numeric bounds; None means unbounded on that side.
RANGE_RULES: dict[str, tuple[float | None, float | None]] = {
    "previous_tickets": (0, None),
    "resolution_time_hours": (0, None),
    "resolution_attempts": (1, None),
    "agent_experience_months": (0, None),
    "transferred_count": (0, 10),
    "account_age_days": (0, None),
    "account_monthly_value": (0, None),
    "similar_issues_last_30_days": (0, None),
    "product_version_age_days": (0, None),
    "ticket_text_length": (0, None),
    "response_count": (1, None),
    "affected_users": (0, None),
}

# Column roles used by feature engineering.
TEXT_FEATURES = ["subject", "description", "error_logs", "stack_trace", "resolution", "feedback_text"]
TEXT_LIST_FEATURES = ["agent_actions", "tags"]
CATEGORICAL_FEATURES = [
    "customer_tier", "product", "product_module", "priority", "severity", "channel",
    "agent_specialization", "satisfaction_score", "environment", "attachments_count",
    "business_impact", "language", "region",
]
BOOLEAN_FEATURES = [
    "escalated", "resolution_helpful", "known_issue", "bug_report_filed",
    "contains_error_code", "contains_stack_trace", "weekend_ticket", "after_hours",
]
NUMERIC_FEATURES = [
    "previous_tickets", "resolution_time_hours", "resolution_attempts", "agent_experience_months",
    "transferred_count", "account_age_days", "account_monthly_value", "similar_issues_last_30_days",
    "product_version_age_days", "response_count", "affected_users",
]
TARGETS = ["category", "subcategory", "customer_sentiment"]

# The customer sentiments that form analysis segments, in declaration order.
SENTIMENTS = ["angry", "confused", "frustrated", "grateful", "neutral", "satisfied"]
ALL_SEGMENT = "__all__"

# A lookup table of allowed values is fixed by design; anything bigger is a wrong input.
MAX_DOMAIN_ROWS = 100_000


def load_domains(field_domains: DataFrame) -> dict[str, list[str]]:
    """Collect the allowed values per enumerated field, in declaration order.

    ``field_domains`` is a fixed lookup (field, position, value); its size is
    checked before it is brought to the driver.
    """
    n = field_domains.count()
    if n > MAX_DOMAIN_ROWS:
        raise ValueError(f"field_domains has {n} rows, more than the {MAX_DOMAIN_ROWS} a lookup may hold")
    rows = field_domains.select("field", "position", "value").distinct().collect()
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r["field"], []).append((int(r["position"]), r["value"]))
    return {k: [v for _, v in sorted(vals)] for k, vals in out.items()}


def domain_text(column: str) -> F.Column:
    """A field's value as text for a domain comparison (integers in decimal)."""
    c = F.col(column)
    if isinstance(FIELD_TYPES.get(column), T.StringType):
        return c
    return c.cast("string")


def missing_columns(df: DataFrame, needed: list[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in needed if c not in have]


def require_columns(df: DataFrame, needed: list[str]) -> None:
    """Fail naming every absent column."""
    absent = missing_columns(df, needed)
    if absent:
        raise ValueError(f"missing required columns: {', '.join(absent)}")


ROLES: dict[str, list[str]] = {
    "text": TEXT_FEATURES,
    "text_list": TEXT_LIST_FEATURES,
    "categorical": CATEGORICAL_FEATURES,
    "boolean": BOOLEAN_FEATURES,
    "numeric": NUMERIC_FEATURES,
    "target": TARGETS,
}


def select_by_role(df: DataFrame, role: str, feature_cols: list[str] | None = None) -> DataFrame:
    """Project one role group of columns, optionally narrowed to ``feature_cols``."""
    if role not in ROLES:
        raise ValueError(f"unknown role {role!r}; roles are {', '.join(ROLES)}")
    cols = [c for c in ROLES[role] if feature_cols is None or c in feature_cols]
    require_columns(df, cols)
    return df.select(*cols)
