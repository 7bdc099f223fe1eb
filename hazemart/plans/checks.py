"""Jobs that report warehouse constraint violations, since Parquet tables do not enforce constraints."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.concurrency import map_concurrently
from hazemart.functions.values import column, is_finite
from hazemart.operators.joins import lookup_join
from hazemart.operators.repeats import repeats_in_word, word_of
from hazemart.schema import DIMENSIONS, FACT_AOD, FOREIGN_KEYS, TABLES, Star, Table
from hazemart.scratch import materialize


class ConstraintViolationError(ValueError):
    """Raised when rows about to be written violate a warehouse constraint."""


def build_column_rules(table: Table, df: DataFrame) -> list[tuple[str, str, Column]]:
    """Return ``(column, rule, is_violated)`` for each rule on a column present in ``df``."""
    rules = []
    for field in table.fields:
        if field.name not in df.columns:
            continue
        if field.required:
            rules.append((field.name, "not_null", F.col(field.name).isNull()))
        if field.required and field.data_type == "double":
            rules.append((field.name, "not_finite", ~is_finite(field.name)))
        if field.max_length:
            rules.append(
                (field.name, "too_long", F.length(field.name) > field.max_length)
            )
    return rules


def find_column_violations(star: Star) -> DataFrame:
    """Return one row per table, row id and null, non-finite or too long column, with its occurrence count."""
    violation_dfs = []
    for table, df in star.tables():
        rules = build_column_rules(table, df)
        invalid_df = df.filter(
            reduce(operator.or_, [is_violated for _, _, is_violated in rules])
        )
        stack_args = [
            expr
            for name, rule, is_violated in rules
            for expr in (F.lit(name), F.when(is_violated, rule))
        ]
        violation_dfs.append(
            invalid_df.select(
                F.lit(table.name), table.key, F.stack(F.lit(len(rules)), *stack_args)
            )
        )
    violation_cols = ["table_name", "row_id", "column_name", "rule"]
    all_violations_df = (
        reduce(DataFrame.union, violation_dfs)
        .toDF(*violation_cols)
        .dropna(subset="rule")
    )
    return all_violations_df.groupBy(violation_cols).agg(
        F.count("*").alias("occurrences")
    )


def find_duplicate_keys(star: Star) -> DataFrame:
    """Return one row per duplicated primary or unique key value. Null and NaN values are ignored."""
    key_count_dfs = [
        star.rows(table.name)
        .dropna(subset=field.name)
        .groupBy(field.name)
        .agg(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.min(table.key).alias("first_id"),
            F.max(table.key).alias("last_id"),
            F.count("*").alias("occurrences"),
        )
        .drop(field.name)
        for table in TABLES
        for field in table.fields
        if field.unique
    ]
    return reduce(DataFrame.union, key_count_dfs).filter(F.col("occurrences") > 1)


def find_orphan_keys(star: Star, foreign_key: str) -> DataFrame:
    """Return the distinct non-null values of ``foreign_key`` that are missing from its dimension."""
    return (
        star.fact_aod.select(foreign_key)
        .dropna()
        .distinct()
        .join(star.rows(FOREIGN_KEYS[foreign_key]), foreign_key, "anti")
    )


def with_orphan_keys(star: Star, facts_df: DataFrame) -> DataFrame:
    """Add ``unknown_<key>`` for each foreign key: its value if missing from the dimension, otherwise null.

    The site dimension becomes too large to broadcast long before the list of orphan keys does, so the facts are
    joined to that list instead.
    """

    def materialize_orphan_keys(key: str) -> DataFrame:
        return materialize(
            find_orphan_keys(star, key).withColumn(f"unknown_{key}", F.col(key))
        )

    for key, orphans_df in zip(
        FOREIGN_KEYS,
        map_concurrently(facts_df.sparkSession, materialize_orphan_keys, FOREIGN_KEYS),
    ):
        facts_df = lookup_join(
            facts_df, orphans_df, [key], "left", traffic=star.fact_aod
        )
    return facts_df


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Return one row per fact and non-null foreign key missing from its dimension, with its occurrence count."""
    orphan_cols = [F.col(f"unknown_{key}").alias(key) for key in FOREIGN_KEYS]
    facts_df = with_orphan_keys(star, star.fact_aod).select("fact_id", *orphan_cols)
    violations_df = facts_df.unpivot(
        "fact_id", list(FOREIGN_KEYS), "column_name", "missing_id"
    ).dropna(subset="missing_id")
    return violations_df.groupBy(violations_df.columns).agg(
        F.count("*").alias("occurrences")
    )


def validate(star: Star) -> None:
    """Raise ``ConstraintViolationError`` listing the violated constraints, if there are any.

    The fact table is scanned twice, once for its own rules and once for its foreign keys. Only counts are shuffled.
    """
    counts_df = (
        _count_row_violations(star)
        .union(_count_key_violations(star))
        .toDF("place", "rule", "times")
    )
    violations = sorted(
        counts_df.filter(F.col("times") > 0)
        .groupBy("place", "rule")
        .sum("times")
        .collect()
    )
    if violations:
        summary = ", ".join(
            f"{qualified_name} {rule} ({count}x)"
            for qualified_name, rule, count in violations
        )
        raise ConstraintViolationError(
            f"The star breaks rules of the warehouse: {summary}"
        )


def _count_row_violations(star: Star) -> DataFrame:
    """Count the violations of each column rule, and duplicate fact ids."""
    count_dfs = []
    for table, df in star.tables():
        count_exprs = {
            (name, rule): is_violated.cast("long")
            for name, rule, is_violated in build_column_rules(table, df)
        }
        if table is FACT_AOD:
            count_exprs = {
                rule_key: F.sum(flag) for rule_key, flag in count_exprs.items()
            }
            count_exprs[table.key, "unique"] = repeats_in_word(table.key)
        count_structs = [
            F.struct(
                F.lit(f"{table.name}.{name}").alias("place"),
                F.lit(rule).alias("rule"),
                count.alias("times"),
            )
            for (name, rule), count in count_exprs.items()
        ]
        counts_array = F.array(*count_structs).alias("outcomes")
        count_dfs.append(
            df.groupBy(word_of(table.key)).agg(counts_array)
            if table is FACT_AOD
            else df.select(counts_array)
        )
    return reduce(
        DataFrame.union,
        [count_df.select(F.inline("outcomes")) for count_df in count_dfs],
    )


def _count_key_violations(star: Star) -> DataFrame:
    """Return one row per duplicated value of a unique dimension column and per orphan foreign key value."""

    def unpivot_keys(
        df: DataFrame, key_cols: Iterable[str], dim_row_count: int
    ) -> DataFrame:
        stack_args = []
        for name in key_cols:
            id_value, text_value = (
                (name, F.lit(""))
                if name in FOREIGN_KEYS
                else (F.lit(0), F.col(name).cast("string"))
            )
            stack_args += [F.lit(name), column(id_value).cast("long"), text_value]
        stacked_df = df.select(
            F.stack(F.lit(len(stack_args) // 3), *stack_args).alias(
                "name", "id", "text"
            )
        )
        return stacked_df.dropna().withColumn("owners", F.lit(dim_row_count))

    unique_cols_by_table = {
        table: [field.name for field in table.fields if field.unique]
        for table in DIMENSIONS
    }
    dim_key_dfs = [
        unpivot_keys(star.rows(table.name), key_cols, 1)
        for table, key_cols in unique_cols_by_table.items()
    ]
    all_keys_df = reduce(
        DataFrame.union, dim_key_dfs, unpivot_keys(star.fact_aod, FOREIGN_KEYS, 0)
    )
    violations_df = (
        all_keys_df.groupBy("name", "id", "text")
        .agg(F.sum("owners").alias("owners"))
        .filter(F.col("owners") != 1)
    )
    is_orphan = F.col("owners") == 0
    dim_name_exprs = [
        F.when(F.col("name").isin(key_cols), table.name)
        for table, key_cols in unique_cols_by_table.items()
    ]
    qualified_name = F.concat_ws(
        ".", F.coalesce(F.when(is_orphan, FACT_AOD.name), *dim_name_exprs), "name"
    )
    return violations_df.select(
        qualified_name, F.when(is_orphan, "foreign_key").otherwise("unique"), F.lit(1)
    )
