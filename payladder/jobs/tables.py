"""Initialize a warehouse and load the manually maintained tables."""

from __future__ import annotations

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from payladder.functions.expressions import literal
from payladder.jobs.parallel import run_in_parallel
from payladder.relational.grouping import union_by_name
from payladder.sources import BatchRefused, Table, Warehouse
from payladder.sources.delimited import read_delimited
from payladder.sources.files import list_data_files, is_same_path
from payladder.sources.history import digest
from payladder.sources.schemas import INPUT_TABLES, RESULTS


def create_tables(warehouse: Warehouse, exports: str | None = None) -> None:
    """Create or replace the seven tables, loading the six inputs from the Parquet ``exports`` directory if given.

    All exports are validated against their declared schemas before any is copied, and the seven tables are
    committed atomically in one version.
    """
    spark = warehouse.spark

    def read_validated_export(export: Table) -> DataFrame:
        return export.conform(
            export.read_widened()
            if export.is_managed()
            else spark.read.parquet(export.export_path)
        )

    def replace_table(table: Table) -> None:
        table.replace(
            export_dfs[table.spec.name]
            if table.spec.name in export_dfs
            else table.no_rows()
        )

    export_dfs = {}
    if exports is not None:
        if is_same_path(spark, exports, warehouse.location):
            raise ValueError(
                "The exports cannot be loaded onto themselves: give the warehouse another folder"
            )
        source = Warehouse(spark, exports).as_of()
        export_dfs = run_in_parallel(
            spark,
            {
                spec.name: partial(read_validated_export, source.table(spec))
                for spec in INPUT_TABLES
            },
        )
    with warehouse.change("create tables") as txn:
        run_in_parallel(
            spark,
            {
                spec.name: partial(replace_table, txn.table(spec))
                for spec in (*INPUT_TABLES, RESULTS)
            },
        )


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Profile the seven tables: one row per column, with its position, data type, row count and null count."""
    profiles, snapshot = [], warehouse.as_of()
    for spec in (*INPUT_TABLES, RESULTS):
        df = snapshot.read(spec)
        column_stats = ", ".join(f"""struct(
                {literal(spec.name)} AS table_name, {literal(name)} AS column_name, {position}L AS position,
                {literal(data_type)} AS data_type, count(*) AS row_count, count(*) - count({name}) AS null_count
            )""" for position, (name, data_type) in enumerate(df.dtypes, start=1))
        profiles.append(df.selectExpr(f"inline(array({column_stats}))"))
    return union_by_name(profiles)


def insert_text_rows(table: Table, path: str, line_end: str = "\n") -> bool:
    """Append headerless CSV files, matching columns by position. A single malformed line rejects the whole batch.

    The same set of unchanged files is appended only once, so an interrupted run is safe to retry. Returns whether
    the batch was new.
    """
    batch_id = digest(list_data_files(table.spark, path))
    with table.change("insert text") as txn:
        if batch_id in (inserted_batch_ids := txn.notes().get("inserted", [])):
            return False
        try:
            txn.append(
                read_delimited(table.spark, path, table.spec.schema, line_end=line_end)
            )
        except (Py4JJavaError, PySparkException) as error:
            if "MALFORMED_RECORD_IN_PARSING" not in str(error):
                raise
            raise BatchRefused(
                f"{table.spec.name}: a line in {path} has a wrong number or type of values"
            ) from error
        txn.note(inserted=[*inserted_batch_ids, batch_id])
    return True
