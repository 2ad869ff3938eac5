"""Readers and writers for warehouse tables, landing zone feeds, CSV files and scratch storage."""

from payladder.sources.landing import Landing
from payladder.sources.table import BatchRefused, Table
from payladder.sources.warehouse import Warehouse

__all__ = ["BatchRefused", "Landing", "Table", "Warehouse"]
