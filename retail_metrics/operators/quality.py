"""Data quality checks: rule quarantine, null profiles, duplicates, contracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALID_AGE = (18, 100)
VALID_GENDERS = ("Male", "Female", "Other")


def check_range(c: Column, lo: float, hi: float) -> Column:
    """True when the value is null or outside the inclusive range."""
    return c.isNull() | ~c.between(lo, hi)


def check_domain(c: Column, allowed: Sequence[str]) -> Column:
    """True when the value is null or not exactly one of ``allowed``."""
    return c.isNull() | ~c.isin(list(allowed))


def customer_rules() -> dict[str, Column]:
    """The customer rules: rule name -> failing condition."""
    return {
        "Invalid Age": check_range(F.col("age"), *VALID_AGE),
        "Invalid Gender": check_domain(F.col("gender"), VALID_GENDERS),
    }


def quarantine(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per input row and failed rule, tagged with ``error_type``.

    All rules are evaluated in one scan: each row carries the array of the
    rule names it fails, exploded into one output row per failure.
    """
    failures = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    )
    return df.withColumn("error_type", F.explode(failures))


def null_profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, nulls and null percentage per column, in one aggregation pass."""
    columns = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    stacked = counts.select(
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("p"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("p.column_name").alias("column_name"),
        "rows",
        F.col("p.nulls").alias("nulls"),
        F.try_divide(F.col("p.nulls") * F.lit(100.0), F.col("rows").cast("double")).alias("null_pct"),
    )


def duplicate_summary(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct keys, repeated keys, extra rows and identical repeats of a feed."""
    keys = list(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    key_stats = per_key.agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return key_stats.crossJoin(distinct_rows).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "distinct_keys",
        "repeated_keys",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("extra_rows"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("identical_repeats"),
    )


def schema_matches(df: DataFrame, schema: T.StructType) -> bool:
    """Whether column names and types equal the declared schema (nullability aside)."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    return got == want


def rule_counts(df: DataFrame, table_name: str, rules: Mapping[str, Column], schema_ok: bool) -> DataFrame:
    """Rows checked and violations per rule, counted in one aggregation.

    ``rules`` maps a rule name to the condition a valid row satisfies; a row
    violates the rule when the condition is false or null.
    """
    names = list(rules)
    counted = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~F.coalesce(cond, F.lit(False))).alias(f"v{i}") for i, cond in enumerate(rules.values())],
    )
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"v{i}").alias("violations")) for i, n in enumerate(names)])
        ).alias("r"),
        "rows",
    ).select(
        "table_name",
        F.col("r.rule").alias("rule"),
        "rows",
        F.col("r.violations").alias("violations"),
        F.lit(schema_ok).alias("schema_ok"),
    )
