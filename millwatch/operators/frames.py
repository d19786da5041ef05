"""DataFrame helpers that take columns as Spark SQL expressions.

The library uses SQL strings throughout. Chained `Column` calls make about a dozen JVM calls per
operator, and a streaming query would incur that overhead in every micro-batch.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.literals import text

BROADCAST_ROWS = 200_000


def derive(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def derive_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns that are evaluated once per row, however often they are referenced.

    Spark inlines an ordinary derived column into every filter on it, but does not inline the
    output of a generator.
    """
    return explode_cases(df, ["*"], [columns])


def aggregate(df: DataFrame, keys: Iterable[str], /, **columns: str) -> DataFrame:
    """Group by the key expressions and compute the named aggregates."""
    agg_columns = [F.expr(f"{expr} AS `{name}`") for name, expr in columns.items()]
    return df.groupBy(*map(F.expr, keys)).agg(*agg_columns)


def explode_cases(
    df: DataFrame, keep: Iterable[str], cases: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per case. All cases must define the same new columns."""
    structs = (
        ", ".join(f"'{name}', {expr}" for name, expr in case.items()) for case in cases
    )
    array_args = ", ".join(f"named_struct({fields})" for fields in structs)
    return df.selectExpr(*keep, f"inline(array({array_args}))")


def unpivot_present(
    df: DataFrame,
    keep: Iterable[str],
    value_exprs: Mapping[str, str],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot `value_exprs` into key column `name` and value column `value`, dropping nulls."""
    cases = [{name: text(key), value: expr} for key, expr in value_exprs.items()]
    return explode_cases(df, keep, cases).where(f"{value} IS NOT NULL")


def build_report_grid(periods: DataFrame, entities: DataFrame) -> DataFrame:
    """Cross join `periods` and `entities` so a report includes combinations with no data.

    Entities are hashed into twice as many shards as there are tasks, and each period is
    replicated to every shard, so neither side has to fit in a single task.
    """
    spark = entities.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = 2 * max(
        parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded_entities = entities.selectExpr("*", f"pmod(hash(*), {num_shards}) AS shard")
    replicated_periods = periods.selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS shard"
    )
    return replicated_periods.join(sharded_entities, "shard").drop("shard")


def rebalance_partitions(df: DataFrame, partition_columns: Iterable[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while splitting large partitions."""
    return df.hint("rebalance", *partition_columns)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive processing if there are fewer input files than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow, checkpointed DataFrame for broadcast if small. Otherwise joins shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
