"""Lossless CSV reading and writing.

Quoting follows RFC 4180. A null is written as an empty field and the empty string as ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def write_delimited(
    df: DataFrame, path: str, *, header: bool = False, mode: str = "errorifexists"
) -> None:
    if header:
        df.write.options(**_CSV_OPTIONS).csv(path, mode=mode, header=True, lineSep="\n")
        return
    # Without a header, a leading U+FEFF in the first value would be mistaken for a byte-order mark. Spark's CSV
    # writer cannot quote it without also quoting nulls, so build the lines manually and quote every string.
    quote_template = """concat('"', replace(`{}`, '"', '""'), '"')"""
    field_exprs = [
        (quote_template if dtype == "string" else "CAST(`{}` AS STRING)").format(name)
        for name, dtype in df.dtypes
    ]
    df.selectExpr(f"array_join(array({', '.join(field_exprs)}), ',', '')").write.mode(
        mode
    ).text(path, lineSep="\n")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    header: bool = False,
    line_end: str = "\n",
) -> DataFrame:
    """Read CSV, mapping fields to ``schema`` by position. A wrong field count or a type mismatch fails the job.

    Values may contain line breaks, so files are not splittable: deliver large batches as multiple files.
    """
    return spark.read.options(**_CSV_OPTIONS, enableDateTimeParsingFallback=False).csv(
        path,
        schema,
        header=header,
        lineSep=line_end,
        multiLine=True,
        mode="FAILFAST",
        # Spark reads a missing value as this sentinel and the sentinel as null. The default would also turn "" into null.
        nullValue=uuid.uuid4().hex,
    )
