"""Parsers for the two CRM feeds: paginated deals, and one detail request per won deal."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.expressions import named_columns, with_columns
from payladder.sources.documents import explode_records, with_parsed_json

# Maps CRM deal properties to output column names.
DEAL_PROPERTIES = {
    "dealname": "dealname",
    "amount": "amount",
    "closedate": "closedate",
    "dealstage": "dealstage",
    "hubspot_owner_id": "owner_id",
    "deal_currency_code": "deal_currency_code",
    "createdate": "createdate",
    "hs_deal_stage_probability": "hs_deal_stage_probability",
    "hs_analytics_source": "hs_analytics_source",
}

_PAGE_SCHEMA = f"""
    results ARRAY<STRUCT<id STRING, properties STRUCT<{", ".join(f"{name} STRING" for name in DEAL_PROPERTIES)}>>>,
    paging STRUCT<next STRUCT<after STRING>>
"""
_DETAIL_SCHEMA = (
    "id STRING, properties STRUCT<hubspot_owner_id STRING, deal_collaborators STRING>"
)


def parse_deal_pages(landed: DataFrame) -> DataFrame:
    """Return one row per landed page, with the parsed ``page`` (null if unparseable) and its ``next_cursor``."""
    pages_df = with_parsed_json(landed, "page", "body", _PAGE_SCHEMA)
    return with_columns(pages_df, next_cursor="page.paging.next.after")


def parse_deal_records(landed: DataFrame) -> DataFrame:
    """Return one row per deal record in any stage, with properties as raw strings, plus one per unparseable page."""
    records_df = explode_records(
        parse_deal_pages(landed),
        "page.results",
        readable="page IS NOT NULL",
        body="body",
        reason="unreadable_page",
    )
    property_exprs = [
        f"record.properties.{name} AS {column}"
        for name, column in DEAL_PROPERTIES.items()
    ]
    return records_df.selectExpr(
        "page_id",
        "position",
        "record.id AS deal_id",
        *property_exprs,
        "next_cursor",
        "fetched_at",
        "reason",
        "raw",
    )


def deal_details(landed: DataFrame) -> DataFrame:
    """Return one row per request, with the deal's distinct ``collaborators``, or a rejection ``reason`` if unparseable."""
    collaborators_expr = (
        "split(coalesce(detail.properties.deal_collaborators, ''), ';')"
    )
    return with_parsed_json(landed, "detail", "body", _DETAIL_SCHEMA).select(
        "request_id",
        "fetched_at",
        *named_columns(
            deal_id="detail.id",
            collaborators=f"array_distinct(array_remove(transform({collaborators_expr}, piece -> trim(piece)), ''))",
            reason="IF(detail IS NULL, 'unreadable_body', NULL)",
            raw="IF(detail IS NULL, body, NULL)",
        ),
    )
