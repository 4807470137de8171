"""Map customers to their industries.

An order is attributed in full to each of its customer's industries, so metrics are not additive across
industries. Orders from unknown customers are dropped.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, explode, lit, to_date, when

from sectorpulse.functions.orders import is_measurable
from sectorpulse.functions.text import distinct_industries
from sectorpulse.operators.dedup import deduplicate_orders

NO_INDUSTRY = ""


def get_customer_industries(customers: DataFrame) -> DataFrame:
    """Return customer_id and `industries`, an array of the customer's distinct non-empty industries."""
    return customers.select(
        "customer_id", distinct_industries("specialized_industries").alias("industries")
    )


def fill_missing_industry(industries_col: str) -> Column:
    """Replace a null or empty industry array with `[NO_INDUSTRY]`."""
    return when(array_size(industries_col) > 0, col(industries_col)).otherwise(
        array(lit(NO_INDUSTRY))
    )


def join_industries(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each row to its customer and explode it into one row per `industry`.

    There is no broadcast hint because the customer table grows with the data. Spark broadcasts it while it is
    small enough, and otherwise splits the skewed partitions caused by hot customer keys.
    """
    joined = df.join(get_customer_industries(customers), "customer_id")
    return joined.withColumn("industry", explode("industries")).drop("industries")


def sum_by_industry(
    df: DataFrame,
    customers: DataFrame,
    measures: Mapping[str, Column],
    *group_cols: str
) -> DataFrame:
    """Sum `measures` by industry and `group_cols`.

    Pre-aggregates by customer to avoid join skew. The join sees one row per customer and group regardless of
    order volume, and only those rows are exploded by industry.
    """
    per_customer = df.groupBy("customer_id", *group_cols).agg(
        *(F.sum(measures[name]).alias(name) for name in measures)
    )
    per_industry = join_industries(per_customer, customers).groupBy(
        "industry", *group_cols
    )
    return per_industry.agg(*(F.sum(name).alias(name) for name in measures))


def count_and_amount_measures() -> dict[str, Column]:
    """Return the `measures` for `sum_by_industry` that produce order_count and total_amount."""
    return {"order_count": lit(1), "total_amount": col("amount")}


def compute_daily_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute order_count and total_amount per industry and order_date."""
    dated_orders = deduplicate_orders(
        orders.filter(is_measurable()),
        "customer_id",
        "amount",
        to_date("ordered_at").alias("order_date"),
    )
    return sum_by_industry(
        dated_orders, customers, count_and_amount_measures(), "order_date"
    )
