"""Filter URLs by static rules and by path templates learned per host from labelled pages.

The paths of a host form a prefix tree. Level by level, numbers and rare segments become the wildcard ``*``, and
sibling branches whose labels do not differ significantly from the rest merge into one branch ``{any}``, whose
subtrees are then pooled. A branch's purity, its share of good labels, is smoothed towards that of its parent, so a
few bad labels do not block a template, and a template without labels falls back to its host's purity.

Only built-in Spark functions are used, and the tree is built from counts per distinct path shape. Each pass
advances every node to its next branching point, so the number of passes does not depend on path depth.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from payladder.functions.expressions import (
    Sql,
    case_when,
    literal,
    named_columns,
    with_columns,
)
from payladder.llm.corpus import write_checkpoint
from payladder.relational.grouping import union_by_name
from payladder.relational.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")
# Matches hexadecimal ids and UUIDs, or else any number.
_VARIABLE_PART_PATTERN = literal(
    r"\b(?=[a-fA-F-]{0,36}[0-9])[0-9a-fA-F-]{8,}+\b|[0-9]+"
)
# End-of-path sentinel; it can never occur as a real segment.
_END_MARKER = "'#'"
_COUNT_COLUMNS = ("urls", "labelled", "good")
_LEVEL_KEYS = ["node", "level"]


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for a host and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def fits(self) -> Sql:
        return f"endswith('.' || host, {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


@dataclass(frozen=True)
class UrlFilter:
    """Applies the longest matching rule, blocking on a tie. If none matches, blocks templates below ``min_purity``.

    A segment becomes a wildcard if fewer than ``min_urls`` URLs have it under one node. A branch is kept separate
    from its siblings if its labels differ from theirs by ``significance`` standard errors. The parent's purity is a
    prior with the weight of ``smoothing`` labels. There is no limit on path depth.
    """

    rules: Sequence[UrlRule] = ()
    min_purity: float = 0.5
    min_urls: int = 3
    significance: float = 2.58
    smoothing: float = 8.0

    def judge(self, pages: DataFrame, labels: DataFrame) -> DataFrame:
        """Return one row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

        ``labels`` has a ``page_id`` and a boolean ``good``; a page with several labels is good only if all of them
        are. Labels containing a null are ignored, and if there are no labels no template is blocked.

        A null URL, or one without ``://``, has an empty host and path. URLs are never truncated. Pages with null or
        duplicate ids are classified like any other, and duplicate rows are counted each time. Other columns are
        ignored. Empty input gives an empty result.
        """
        page_labels = labels.groupBy("page_id").agg(
            *named_columns(good="bool_and(good)")
        )
        with_shape = with_columns(
            split_urls(pages),
            shape=f"regexp_replace(path, {_VARIABLE_PART_PATTERN}, '*')",
        )
        urls = write_checkpoint(lookup_join(with_shape, page_labels, ["page_id"]))
        counts = named_columns(
            urls="count(*)", labelled="count(good)", good="count_if(good)"
        )
        templates = self._templates(
            write_checkpoint(urls.groupBy("host", "shape").agg(*counts))
        )

        sorted_rules = sorted(
            self.rules,
            key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name),
        )
        template_verdict = (
            f"IF(purity < {self.min_purity:e}, {literal(BLOCK)}, {literal(ALLOW)})"
        )
        decision_columns = named_columns(
            rule=case_when(
                ((rule.fits, literal(rule.name)) for rule in sorted_rules),
                "CAST(NULL AS STRING)",
            ),
            verdict=case_when(
                ((rule.fits, literal(rule.verdict)) for rule in sorted_rules),
                template_verdict,
            ),
        )
        with_template = lookup_join(urls, templates, ["host", "shape"], "inner")
        return with_template.select(
            "page_id", "host", "path", *decision_columns, "template", "purity"
        )

    def _templates(self, shapes: DataFrame) -> DataFrame:
        global_purity = shapes.selectExpr(
            "nvl(try_divide(sum(good), sum(labelled)), 1D)"
        ).first()[0]
        roots = _sum_counts(shapes, "host").selectExpr(
            "host", f"{self._smoothed('', f'{global_purity!r}D')} AS purity"
        )
        pending = with_columns(
            lookup_join(shapes, roots, ["host"], "inner"), template="''", depth="0"
        )
        completed = []
        while not completed or not pending.isEmpty():
            advanced = write_checkpoint(self._descend(pending))
            pending = advanced.filter("NOT ended")
            completed.append(
                advanced.filter("ended").select("host", "shape", "template", "purity")
            )
        return union_by_name(completed)

    def _descend(self, shapes: DataFrame) -> DataFrame:
        """Advance each shape from its current node (``template``) to its end or just past the next branching point."""
        shapes = with_columns(
            shapes,
            node="unhex(md5(host || template))",
            member="unhex(md5(host || shape))",
        )
        remaining_segments = f"slice(array_append(split(shape, '/'), {_END_MARKER}), depth + 2, char_length(shape) + 1)"
        path_segments = shapes.selectExpr(
            "node",
            "member",
            *_COUNT_COLUMNS,
            f"posexplode({remaining_segments}) AS (level, segment)",
        )
        branches_by_shape = lookup_join(
            path_segments.drop(*_COUNT_COLUMNS),
            self._ways(path_segments),
            [*_LEVEL_KEYS, "segment"],
            "inner",
        ).groupBy("member")
        routes = branches_by_shape.agg(
            *named_columns(
                route="sort_array(collect_list((level, branch, labelled, good, all_labelled)))"
            )
        )

        # A branch that has all of its parent's labels adds no new evidence, so it keeps the prior.
        update_purity = f"(prior, own) -> IF(own.labelled = own.all_labelled, prior, {self._smoothed('own.', 'prior')})"
        updated_columns = named_columns(
            purity=f"aggregate(route, purity, {update_purity})",
            template=f"concat_ws('/', template, array_remove(route.branch, {_END_MARKER}))",
            depth="depth + size(route)",
            ended=f"array_contains(route.branch, {_END_MARKER})",
        )
        return shapes.join(routes, "member").select(
            "host", "shape", *_COUNT_COLUMNS, *updated_columns
        )

    def _ways(self, path_segments: DataFrame) -> DataFrame:
        """Map each segment to its branch and label counts, on every level down to the node's first branching point."""
        child = f"IF(urls < {self.min_urls:d} AND segment NOT IN ('', {_END_MARKER}), '*', segment)"
        segments = write_checkpoint(
            with_columns(
                _sum_counts(path_segments, *_LEVEL_KEYS, "segment"), child=child
            )
        )
        children = _sum_counts(segments, *_LEVEL_KEYS, "child")
        level_totals = named_columns(
            siblings=f"count_if(child <> {_END_MARKER})",
            all_labelled="sum(labelled)",
            all_good="sum(good)",
        )
        children = lookup_join(
            children,
            children.groupBy(*_LEVEL_KEYS).agg(*level_totals),
            _LEVEL_KEYS,
            "inner",
        )
        branch = f"IF(child = {_END_MARKER} OR siblings = 1 OR {self._stands_out}, child, '{{any}}')"
        children = write_checkpoint(with_columns(children, branch=branch))

        branches = _sum_counts(children, *_LEVEL_KEYS, "branch", "all_labelled")
        branching_levels = (
            branches.filter(f"branch <> {_END_MARKER}")
            .groupBy(*_LEVEL_KEYS)
            .count()
            .filter("count > 1")
        )
        branches = lookup_join(
            branches,
            branching_levels.groupBy("node").agg(*named_columns(fork="min(level)")),
            ["node"],
        )
        reached_branches = branches.filter("fork IS NULL OR level <= fork")
        child_branches = lookup_join(
            children.select(*_LEVEL_KEYS, "child", "branch"),
            reached_branches,
            [*_LEVEL_KEYS, "branch"],
            "inner",
        )
        return lookup_join(
            segments.select(*_LEVEL_KEYS, "segment", "child"),
            child_branches,
            [*_LEVEL_KEYS, "child"],
            "inner",
        )

    @property
    def _stands_out(self) -> Sql:
        """Two-proportion z-test of a child against its siblings; null where the test is undefined."""
        pooled_rate = "try_divide(all_good, all_labelled)"
        variance = f"{pooled_rate} * (1 - {pooled_rate}) * labelled * (1 - try_divide(labelled, all_labelled))"
        return f"try_divide(abs(good - labelled * {pooled_rate}), sqrt({variance})) > {self.significance:e}"

    def _smoothed(self, prefix: Sql, prior: Sql) -> Sql:
        return f"nvl(try_divide({prefix}good + {self.smoothing:e} * {prior}, {prefix}labelled + {self.smoothing:e}), {prior})"


def split_urls(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` up to ``?`` or ``#``."""
    host, path = (
        f"regexp_extract(nvl(CAST(url AS STRING), ''), {_HOST_AND_PATH_PATTERN}, {group})"
        for group in (1, 2)
    )
    lowercase_host = (
        f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return pages.selectExpr("page_id", f"{lowercase_host} AS host", f"{path} AS path")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *named_columns(**{name: f"sum({name})" for name in _COUNT_COLUMNS})
    )
