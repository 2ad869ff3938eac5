"""Parse landed JSON response bodies against a declared schema.

A body is parseable if it is exactly one complete JSON object that matches the schema and is not an error response.
Anything else (null, truncated JSON, an HTML error page) yields no records and never fails the job.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame

from payladder.functions.expressions import (
    Sql,
    literal,
    with_columns,
    with_columns_no_pushdown,
)
from payladder.relational.grouping import first_per_group

# Sentinel position for the placeholder row emitted for an unparseable body.
UNPARSEABLE_BODY_POSITION = -1

_STRICT_JSON_OPTIONS = "map('columnNameOfCorruptRecord', 'misfit', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
# Unquoted numbers that do not round-trip through Spark's parser: decimals, exponents and negative zero.
_LOSSY_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?|-0(?!\d)"
_LOSSY_NUMBER_PREFILTER = literal(r'"\s*:\s*(?:-|\d+[.eE])')
_JSON_WRAPPER_KEY = f"frame_{secrets.token_hex(8)}"


def with_parsed_json(
    df: DataFrame, output_col: str, body: str, schema_ddl: str
) -> DataFrame:
    """Add ``output_col`` containing the parsed ``body``, or null if it is unparseable.

    ``schema_ddl`` must declare every leaf field as a string. Unquoted numbers keep their original digits.
    """
    # Spark stops parsing after the first object, so wrap the body and append a sentinel to detect trailing content.
    # The wrapper key is random, so a body cannot spoof the sentinel or close and reopen the wrapper.
    quoted_body = _quote_numbers(
        body, sorted(set(re.findall(r"(\w+) STRING", schema_ddl)))
    )
    wrapped_body = f"""concat('{{"{_JSON_WRAPPER_KEY}":[', {quoted_body}, ',{{"status":"{_JSON_WRAPPER_KEY}"}}]}}')"""
    wrapper_schema = literal(
        f"{_JSON_WRAPPER_KEY} ARRAY<STRUCT<status STRING, {schema_ddl}>>, misfit STRING"
    )
    parsed_df = with_columns_no_pushdown(
        df,
        _parsed=f"from_json({wrapped_body}, {wrapper_schema}, {_STRICT_JSON_OPTIONS})",
    )
    objects_expr = f"_parsed.{_JSON_WRAPPER_KEY}"
    is_well_formed = f"_parsed.misfit IS NULL AND get({objects_expr}, 1).status = '{_JSON_WRAPPER_KEY}'"
    document_expr = f"IF({is_well_formed} AND NOT get({objects_expr}, 0).status <=> 'error', get({objects_expr}, 0), NULL)"
    return with_columns(parsed_df, **{output_col: document_expr}).drop("_parsed")


def explode_records(
    pages_df: DataFrame, records_expr: Sql, *, readable: Sql, body: Sql, reason: str
) -> DataFrame:
    """Explode ``records_expr`` into one row per element, with ``position``, ``record`` and its ``raw`` JSON.

    An unparseable page yields one placeholder row at ``UNPARSEABLE_BODY_POSITION``, with the body as ``raw`` and a
    ``reason``. This lets a single pass over a feed produce both the rows to load and the rows to quarantine.
    """
    exploded_df = pages_df.selectExpr(
        "*",
        f"IF({readable}, NULL, {literal(reason)}) AS reason",
        f"IF({readable}, NULL, {body}) AS raw",
        f"IF({readable}, {records_expr}, NULL) AS _records",
    ).selectExpr(
        "* EXCEPT (_records)", "posexplode_outer(_records) AS (position, record)"
    )
    return with_columns(
        exploded_df.filter("position IS NOT NULL OR reason IS NOT NULL"),
        position=f"CAST(coalesce(position, {UNPARSEABLE_BODY_POSITION}) AS BIGINT)",
        raw="coalesce(raw, to_json(record))",
    )


def filter_parsed_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(f"position <> {UNPARSEABLE_BODY_POSITION}")


def nullify_raw_unless_rejected(records_df: DataFrame) -> DataFrame:
    """Set ``raw`` to null on valid records to save space. Call this before caching or writing all records."""
    return with_columns(records_df, raw="IF(reason IS NULL, NULL, raw)")


def get_latest_records(records_df: DataFrame, id_col: str) -> DataFrame:
    """Return the latest record for each non-null ID, even if it is invalid. There is no fallback to earlier versions."""
    non_null_id_df = records_df.filter(f"{id_col} IS NOT NULL")
    return first_per_group(
        non_null_id_df, [id_col], "fetched_at DESC, page_id DESC, position DESC"
    )


def _quote_numbers(body: Sql, field_names: Sequence[str]) -> Sql:
    """Quote numbers that Spark would otherwise parse as doubles, turning 12000000.50 into '1.20000005E7'."""
    pattern = literal(
        rf'("(?:{"|".join(field_names)})"\s*:\s*)({_LOSSY_NUMBER_PATTERN})'
    )
    return f"""IF({body} RLIKE {_LOSSY_NUMBER_PREFILTER}, regexp_replace({body}, {pattern}, '$1"$2"'), {body})"""
