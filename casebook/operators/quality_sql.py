"""The row checks as DuckDB SQL expressions over ``ticket_records``, used to test the Spark checks."""

from __future__ import annotations

from casebook.contract import FIELD_NAMES


def _domain_sql_checks(domain_fields: list[str]) -> str:
    return " OR ".join(
        f"({f} IS NOT NULL AND CAST({f} AS VARCHAR) NOT IN "
        f"(SELECT value FROM field_domains WHERE field = '{f}'))" for f in domain_fields)


_LIST_FIELDS_SQL = ["agent_actions", "tags", "related_tickets", "kb_articles_viewed", "kb_articles_helpful",
                    "auto_suggested_solutions"]
_REQUIRED_SQL = [f for f in FIELD_NAMES if f not in
                 ("created_at", "updated_at", "resolved_at", "escalation_reason", "resolution_template_used")]
_DOMAIN_FIELDS_SQL = ["agent_specialization", "attachments_count", "business_impact", "category", "channel",
                      "customer_sentiment", "customer_tier", "environment", "escalation_reason", "language",
                      "priority", "product", "product_module", "region", "resolution_code",
                      "satisfaction_score", "severity", "subcategory"]

SCHEMA_FLAG_SQL_EXPR = "COALESCE(" + " OR ".join(
    [f"{f} IS NULL" for f in _REQUIRED_SQL]
    + [_domain_sql_checks(_DOMAIN_FIELDS_SQL)]
    + ["isnan(resolution_time_hours) OR resolution_time_hours < 0",
       "previous_tickets < 0", "agent_experience_months < 0", "account_age_days < 0",
       "account_monthly_value < 0", "similar_issues_last_30_days < 0", "product_version_age_days < 0",
       "ticket_text_length < 0", "affected_users < 0", "resolution_attempts < 1", "response_count < 1",
       "transferred_count < 0 OR transferred_count > 10"]
    + [f"list_count({f}) < len({f})" for f in _LIST_FIELDS_SQL]) + ", false)"

TIMING_FLAG_SQL_EXPR = ("COALESCE(resolved_at < created_at OR updated_at < created_at "
                        "OR resolved_at < updated_at, false)")
MISSING_FLAG_SQL_EXPR = "COALESCE(" + " OR ".join(
    [f"{f} IS NULL" for f in FIELD_NAMES] + ["isnan(resolution_time_hours)"]) + ", false)"
MISSING_REQUIRED_FLAG_SQL_EXPR = "COALESCE(" + " OR ".join(
    [f"{f} IS NULL" for f in FIELD_NAMES if f not in ("escalation_reason", "resolution_template_used")]
    + ["isnan(resolution_time_hours)"]) + ", false)"
