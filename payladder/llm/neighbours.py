"""Look up the previous document in ID order without sorting the corpus in a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.functions.expressions import Sql, with_columns, with_columns_no_pushdown
from payladder.llm.corpus import DOCUMENT_ORDER


def with_previous_doc_value(
    docs: DataFrame, column: str, output_column: str, tiebreaker: Sql
) -> DataFrame:
    """Add ``output_column`` with the ``column`` value of the row with the next smaller ``doc_id``.

    The smallest ID wraps around to the largest, so a single row gets its own value. Null IDs sort as the largest, and
    rows with the same ID are ordered by ``tiebreaker``. Rows are range-partitioned evenly by ID, and the rows at the
    upper bound of each range are also copied to the next partition.
    """
    keyed_df = docs.selectExpr(
        "struct(*) AS document",
        f"{DOCUMENT_ORDER} AS seniority",
        f"{tiebreaker} AS tie",
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = ", ".join(
        f"{i / num_partitions!r}D" for i in range(1, num_partitions + 1)
    )
    upper_bounds = keyed_df.selectExpr(
        f"percentile_approx(seniority, array({quantiles}), {100 * num_partitions})"
    ).first()[0]
    # Percentiles are computed on doubles, so IDs are compared as doubles too.
    upper_bounds = sorted(set(map(float, upper_bounds or [0])))
    bounds_expr = f"array({', '.join(f'{bound!r}D' for bound in upper_bounds)})"
    search_steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(upper_bounds).bit_length()))
    )
    bisect_expr = f"(below, step) -> IF(get({bounds_expr}, below + step - 1) < seniority, below + step, below)"
    bucketed_df = with_columns_no_pushdown(
        keyed_df, home=f"aggregate(array({search_steps}), 0, {bisect_expr})"
    )
    replicated_df = bucketed_df.selectExpr(
        "*",
        f"explode(IF(seniority = {bounds_expr}[home], array(true, false), array(true))) AS own",
    )
    partitioned_df = with_columns(
        replicated_df, part=f"IF(own, home, (home + 1) % {len(upper_bounds)})"
    ).repartitionById(len(upper_bounds), "part")

    previous_value = F.expr(
        f"lead(document.`{column}`) OVER (PARTITION BY part ORDER BY own DESC, seniority DESC, tie)"
    )
    paired_df = partitioned_df.withColumn("following", previous_value).filter("own")
    return paired_df.select(
        F.col("document").withField(output_column, F.col("following")).alias("document")
    ).select("document.*")
