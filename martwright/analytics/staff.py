"""Staff reporting hierarchy and team revenue rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import TOTAL_TYPE, revenue
from martwright.operators.graph import find_roots, aggregate_subtrees
from martwright.workspace import materialize


def staff_hierarchy(staff: DataFrame) -> DataFrame:
    """Return each employee's root manager and depth; both are null if the chain has a cycle."""
    roots = find_roots(staff.select("staff_id", "manager_id").toDF("node", "parent"))
    return roots.toDF("staff_id", "root_id", "depth").withColumn(
        "in_loop", F.isnull("root_id")
    )


def team_revenue(staff: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each employee's own revenue, team size and team revenue.

    A team includes the employee and all direct and indirect reports.
    """
    staff_revenue = sales.groupBy("staff_id").agg(revenue().alias("revenue"))
    employees = materialize(
        staff.join(staff_revenue, "staff_id", "left").select(
            F.col("staff_id").alias("node"),
            F.col("manager_id").alias("parent"),
            F.lit(1).cast("bigint").alias("members"),
            F.coalesce("revenue", F.lit(0)).cast(TOTAL_TYPE).alias("revenue"),
        )
    )
    teams = aggregate_subtrees(employees, ["members", "revenue"]).toDF(
        "node", "team_size", "team"
    )
    return employees.join(teams, "node").select(
        F.col("node").alias("staff_id"),
        "team_size",
        F.col("revenue").cast("double").alias("own_revenue_usd"),
        F.col("team").cast("double").alias("team_revenue_usd"),
    )
