"""Lookup tables used to transform feed records into table rows, and their change logs.

The change logs let an incremental load reprocess only the records affected by an inserted, updated or deleted entry.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from payladder.jobs.intake import get_batch_count
from payladder.operators import deals, surveys, time_entries
from payladder.relational.grouping import sum_by_key
from payladder.sources import Landing, Table, Warehouse
from payladder.sources.history import digest
from payladder.sources.schemas import (
    ACCEPTED_IDENTITIES,
    ACCEPTED_TASKS,
    DEAL_CLIENTS,
    IDENTITIES,
    INTEGER,
    PROJECT_RULES,
    TableSpec,
    columns,
)


@dataclass(frozen=True)
class Lookups:
    """The landed identities and project rules, the accepted fixes that supplement them, and the resolved clients."""

    landing: Landing
    warehouse: Warehouse

    def hours_rows(self, entries: DataFrame) -> DataFrame:
        """Transform valid time entries into rows of the hours table."""
        identities = self.read(IDENTITIES)
        rules = self.read(PROJECT_RULES)
        return time_entries.normalize_time_entries(
            entries, identities, rules, tasks=self._stored(ACCEPTED_TASKS)
        )

    def deal_rows(
        self,
        won_deals: DataFrame,
        details: DataFrame,
        channels: Mapping[str, str] | None,
    ) -> DataFrame:
        """Transform won deals into rows of the deals table, enriched with resolved clients if available."""
        participants = deals.expand_collaborators(won_deals, details)
        return deals.normalize_deals(
            participants, self.read(IDENTITIES), channels, self._stored(DEAL_CLIENTS)
        )

    def survey_rows(self, responses: DataFrame) -> DataFrame:
        """Transform the ``responses`` that passed validation into satisfaction table rows, including ``form_id``."""
        return surveys.normalize_surveys(
            responses, self.read(PROJECT_RULES), with_form=True
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the identities, project rules or deal clients. Landed identities take precedence over accepted ones."""
        if spec == DEAL_CLIENTS:
            return self.warehouse.table(spec).read_or_empty()
        landed = self.landing.read(spec)
        accepted = self._stored(ACCEPTED_IDENTITIES) if spec == IDENTITIES else None
        return (
            landed
            if accepted is None
            else landed.unionByName(accepted.join(landed, "source_key", "anti"))
        )

    def fingerprint(self, spec: TableSpec) -> str:
        """Return a fingerprint that changes whenever the result of ``read`` may have changed, without scanning rows."""
        if spec == DEAL_CLIENTS:
            return self.warehouse.table(spec).fingerprint()
        accepted_fingerprint = (
            self.warehouse.table(ACCEPTED_IDENTITIES).fingerprint()
            if spec == IDENTITIES
            else None
        )
        return digest(self.landing.fingerprint(spec), accepted_fingerprint)

    def log(self, spec: TableSpec) -> Table:
        """Return the lookup's change log. ``change`` is 1 for an insert and -1 for a delete; an update logs both."""
        schema = StructType([*spec.schema, *columns(change=INTEGER, batch=INTEGER)])
        return self.warehouse.table(
            TableSpec(f"intake/{spec.name}", schema, append_only=True)
        )

    def track(self, spec: TableSpec) -> None:
        """Append the lookup's changes since it was last tracked to its change log."""
        fingerprint = self.fingerprint(spec)
        with self.log(spec).change(f"take in {spec.name}") as change_log:
            if change_log.notes().get("fingerprint") == fingerprint:
                return
            column_names = spec.schema.names
            batch_id = get_batch_count(change_log)
            negated_log = change_log.read_or_empty().selectExpr(
                *column_names, "-change AS change"
            )
            changes = sum_by_key(
                column_names,
                self.read(spec).selectExpr("*", "1L AS change"),
                negated_log,
            ).filter("change <> 0")
            change_log.append(changes.selectExpr("*", f"{batch_id:d}L AS batch"))
            change_log.note(fingerprint=fingerprint, batches=batch_id + 1)

    def _stored(self, spec: TableSpec) -> DataFrame | None:
        return (
            self.warehouse.read(spec) if self.warehouse.table(spec).exists() else None
        )
