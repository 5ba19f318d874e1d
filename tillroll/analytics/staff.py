"""Revenue rollups over the employee hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by

from tillroll.functions.money import cents_to_money, summed
from tillroll.operators.graphs import ancestors
from tillroll.operators.joins import lookup
from tillroll.plans.sales import sales_by, invoices_with_sales, sum_columns
from tillroll.sources.store import Source, Store


def employee_team_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revenue from each employee's own customers and from their whole team's.

    A team is an employee plus all direct and indirect reports. ``depth`` is the distance to the
    root (an employee with a null or unknown manager), or null if the reporting chain has a cycle.
    """
    store = Store.of(spark, source)
    managers = store.employees.selectExpr(
        "employee_id AS reports_to", "employee_id AS parent"
    )
    employees = store.employees.select(col("employee_id").alias("node"), "reports_to")
    edges = lookup(employees, managers, "reports_to", "left").drop("reports_to")
    ancestor_pairs = ancestors(edges)
    roots = edges.filter(isnull("parent")).select(col("node").alias("ancestor"))
    depths = lookup(ancestor_pairs, roots, "ancestor").selectExpr(
        "node AS employee_id", "steps AS depth"
    )

    sales_by_rep = (
        store.customers.join(
            sales_by(invoices_with_sales(store), "customer_id"), "customer_id", "left"
        )
        .groupBy(col("support_rep_id").alias("node"))
        .agg(count("*").alias("n_customers"), *sum_columns("cents"))
    )
    team_totals = (
        ancestor_pairs.join(sales_by_rep, "node", "left")
        .fillna(0)
        .groupBy(col("ancestor").alias("employee_id"))
        .agg(
            count("*").alias("team_size"),
            F.sum("n_customers").alias("team_customers"),
            cents_to_money(min_by("cents", "steps")).alias("own_revenue"),
            cents_to_money(summed("cents")).alias("team_revenue"),
        )
    )
    return depths.join(team_totals, "employee_id", "right")
