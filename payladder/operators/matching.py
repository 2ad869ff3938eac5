"""Resolve source identities to consultants, match free text to projects, and report unmatched values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.expressions import Sql, literal, named_columns, with_columns
from payladder.relational.grouping import first_per_group
from payladder.relational.joins import lookup_join
from payladder.relational.substrings import with_substring_matches

UNKNOWN_CONSULTANT = "UNKNOWN"
UNKNOWN_PROJECT = "PROJ_UNKNOWN"

# Values of project_rules.feed: "time" rules match task names, "survey" rules match project names in surveys.
TIME_FEED = "time"
SURVEY_FEED = "survey"


def resolve_consultant(
    df: DataFrame, join_key: str, identities: DataFrame
) -> DataFrame:
    """Add ``consultant_id`` by exact match of ``join_key`` to an owner ID or email. Unmatched rows get ``UNKNOWN_CONSULTANT``."""
    resolved = lookup_join(
        df,
        identities.selectExpr(f"source_key AS {join_key}", "consultant_id"),
        [join_key],
    )
    return with_columns(
        resolved,
        consultant_id=f"coalesce(consultant_id, {literal(UNKNOWN_CONSULTANT)})",
    )


def match_project(
    df: DataFrame, text_column: str, rules: DataFrame, feed: str
) -> DataFrame:
    """Add ``project_id`` and ``priority`` from the first rule matching ``text_column``, plus a ``matching_rules`` count.

    Keywords match as literal, case-insensitive substrings; accents and whitespace are significant.
    """
    keywords = _get_feed_rules(rules, feed).select("priority", "project_id", "needle")
    return with_columns(
        with_substring_matches(df, f"lower({text_column})", keywords),
        matching_rules="coalesce(array_size(found), 0L)",
        priority="array_min(found).priority",
        project_id=f"coalesce(array_min(found).project_id, {literal(UNKNOWN_PROJECT)})",
    ).drop("found")


def map_exact_task_names(df: DataFrame, task_mappings: DataFrame) -> DataFrame:
    """Replace an unknown ``project_id`` by looking up the lowercased ``task_name`` in ``task_mappings``."""
    task_lookup = task_mappings.selectExpr(
        "task_name AS whole_task", "project_id AS task_project"
    )
    joined = lookup_join(
        with_columns(df, whole_task="lower(task_name)"), task_lookup, ["whole_task"]
    )
    project_id_expr = f"IF(project_id = {literal(UNKNOWN_PROJECT)}, coalesce(task_project, project_id), project_id)"
    return with_columns(joined, project_id=project_id_expr).drop(
        "whole_task", "task_project"
    )


def filter_by_keywords(
    df: DataFrame, text_column: str, rules: DataFrame, feed: str
) -> DataFrame:
    """Keep rows whose ``text_column`` contains a keyword from any of the feed's ``rules``."""
    keywords = _get_feed_rules(rules, feed).select("needle").distinct()
    return (
        with_substring_matches(df, f"lower({text_column})", keywords)
        .filter("array_size(found) > 0")
        .drop("found")
    )


def summarize_project_matches(
    df: DataFrame, text_column: str, rules: DataFrame, feed: str
) -> DataFrame:
    """Count occurrences and matching rules per distinct ``text_column`` value. Zero or multiple matches warrant a rule review."""
    text_counts = df.groupBy(*named_columns(source_text=text_column)).agg(
        *named_columns(occurrences="count(*)")
    )
    return match_project(text_counts, "source_text", rules, feed).selectExpr(
        f"{literal(feed)} AS feed",
        "source_text",
        "occurrences",
        "matching_rules",
        "priority",
        "project_id",
    )


def unmapped_identities(source_keys: DataFrame, identities: DataFrame) -> DataFrame:
    """Count records per unmapped (``feed``, ``source_key``) pair and suggest a likely consultant.

    The suggestion is a consultant whose key differs only in case or in leading or trailing spaces.
    """
    key_counts = source_keys.groupBy("feed", "source_key").agg(
        *named_columns(record_count="count(*)")
    )
    normalized_key = "lower(trim(source_key))"
    unmapped = with_columns(
        key_counts.join(identities, "source_key", "anti"), loose_key=normalized_key
    )
    suggestions = identities.groupBy(*named_columns(loose_key=normalized_key)).agg(
        *named_columns(suggested_consultant_id="min(consultant_id)")
    )
    return lookup_join(unmapped, suggestions, ["loose_key"]).select(
        "feed", "source_key", "record_count", "suggested_consultant_id"
    )


def frequent_unmatched_tasks(
    entries: DataFrame, rules: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return task names that match no rule and account for at least 1 / ``support_denominator`` of unmatched entries.

    Entries are aggregated by name before matching, so rules are evaluated once per name. This is cheaper
    than matching every entry to build a frequency sketch, and gives exact counts.
    """
    unmatched = _get_unmatched_tasks(entries, rules)
    total = unmatched.selectExpr("sum(entry_count)").scalar()
    return (
        unmatched.withColumn("unmatched_total", total)
        .filter(f"entry_count * {support_denominator:d} >= unmatched_total")
        .withColumnRenamed("entry_count", "approx_count")
    )


def suggest_project_rules(
    entries: DataFrame, rules: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each unmatched task name, suggest the rule whose keyword has the smallest edit distance to one of its words.

    Keywords are split into ``max_edits + 1`` segments; any word within ``max_edits`` edits must contain one unchanged.
    Levenshtein distance is therefore computed only for those candidate pairs, with no false negatives.
    """

    def get_segment_offset(segment_index: Sql) -> Sql:
        return f"CAST(length(needle) * ({segment_index}) DIV {max_edits + 1:d} AS INT)"

    segment_expr = f"substr(needle, {get_segment_offset('part')} + 1, {get_segment_offset('part + 1')} - {get_segment_offset('part')})"
    segments = _get_feed_rules(rules, TIME_FEED).selectExpr(
        "*",
        f"explode(array_distinct(transform(sequence(0, {max_edits}), part -> {segment_expr}))) AS piece",
    )
    words = _get_unmatched_tasks(entries, rules).selectExpr(
        "*", "explode(array_distinct(array_remove(split(task_name, ' '), ''))) AS word"
    )
    segment_matches = with_substring_matches(
        words, "word", segments.selectExpr("piece AS needle").distinct()
    ).selectExpr("task_name", "entry_count", "word", "explode(found.needle) AS piece")
    candidates = lookup_join(segment_matches, segments, ["piece"], "inner").filter(
        f"abs(length(word) - length(needle)) <= {max_edits}"
    )
    scored_candidates = with_columns(
        candidates, distance="CAST(levenshtein(word, needle) AS BIGINT)"
    )
    best_matches = first_per_group(
        scored_candidates.filter(f"distance <= {max_edits}"),
        ["task_name"],
        "distance, priority",
    )
    return best_matches.select(
        "task_name", "entry_count", "keyword", "project_id", "distance"
    )


def _get_unmatched_tasks(entries: DataFrame, rules: DataFrame) -> DataFrame:
    grouped_tasks = entries.filter("task_name IS NOT NULL").groupBy(
        *named_columns(task_name="lower(task_name)")
    )
    keywords = _get_feed_rules(rules, TIME_FEED).select("needle")
    task_matches = with_substring_matches(
        grouped_tasks.agg(*named_columns(entry_count="count(*)")), "task_name", keywords
    )
    return task_matches.filter("array_size(found) = 0").drop("found")


def _get_feed_rules(rules: DataFrame, feed: str) -> DataFrame:
    return rules.filter(f"feed = {literal(feed)}").selectExpr(
        "*", "lower(keyword) AS needle"
    )
