"""Column-level quality profiles of the stored product table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Expected result in SQL (DuckDB dialect) for the stored table, used by the tests.
NULL_PROFILE_SQL_TEMPLATE = """
SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count("{c}") AS nulls,
       {null_text} AS null_text,
       CAST(count(*) - count("{c}") + {null_text} AS DOUBLE) / count(*) AS null_fraction
FROM product_rows
"""


def null_profile_sql(schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        text = (f"count(*) FILTER (WHERE \"{f.name}\" = 'null')" if isinstance(f.dataType, T.StringType)
                else "0")
        parts.append(NULL_PROFILE_SQL_TEMPLATE.format(c=f.name, null_text=text))
    return "\nUNION ALL\n".join(parts)


def null_profile(rows: DataFrame) -> DataFrame:
    """One row per column: rows, SQL NULLs, the text ``null`` (string columns), fraction."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in rows.schema.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.col(f.name) == "null", 1)).alias(f"t_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"t_{f.name}"))
    totals = rows.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls"),
                                 F.col(f"t_{f.name}").alias("null_text")) for f in rows.schema.fields])
    out = totals.select("_rows", F.inline(entries))
    return out.select("column_name", F.col("_rows").alias("rows"), "nulls", "null_text",
                      ((F.col("nulls") + F.col("null_text")) / F.col("_rows")).alias("null_fraction"))
