"""How likely customers are to order again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.versions import current_orders

DAYS = 90
# Customers are alike if their orders in the last period and the days since their last order have the same binary magnitude.
MOST_ORDERS, MOST_AGE = 6, 10
# A group's own rate counts as much as that of all groups with as many orders once it has so many customers.
PRIOR_CUSTOMERS = 10


def _magnitude(number: Column, most: int) -> Column:
    return F.least(F.floor(F.log2(number + 1)), F.lit(most)).cast("int")


def return_rates(counts: dict[tuple[int, int], tuple[int, int]]) -> list[tuple[int, int, float]]:
    """Share of returned customers per (orders, age), from customers and returned ones in each group seen.

    Small groups lean on all groups with as many orders, and these on all
    customers. Without any customers, every rate is a half.
    """

    def rate(rows: list[tuple[int, int]], prior: float, weight: int = PRIOR_CUSTOMERS) -> float:
        return (sum(r[1] for r in rows) + weight * prior) / (sum(r[0] for r in rows) + weight)

    overall, rates = rate(list(counts.values()), 0.5, 1), []
    for orders in range(MOST_ORDERS + 1):
        alike = rate([n for (o, _), n in counts.items() if o == orders], overall)
        rates += [(orders, age, rate([counts.get((orders, age), (0, 0))], alike)) for age in range(MOST_AGE + 1)]
    return rates


def customer_return_forecast(raw_orders: DataFrame, first: dt.date) -> DataFrame:
    """Per customer with an order before ``first``: the chance of another within 90 days, and whether one came.

    The chance is learned from the 90 days before ``first``: how many of the
    customers who looked alike at their start ordered in them. Orders from
    ``first`` on only decide ``returned``. Guests are left out.
    """
    day, start = F.to_date("ordered_at"), first - dt.timedelta(DAYS)

    def looks(at: dt.date) -> list[Column]:
        """Orders in the period before ``at``, and days since the last one; null age without any order before."""
        age = F.datediff(F.lit(at), F.max(F.when(day < F.lit(at), day)))
        recent = F.count_if((day < F.lit(at)) & (day >= F.lit(at - dt.timedelta(DAYS))))
        return [_magnitude(recent, MOST_ORDERS), _magnitude(age, MOST_AGE)]

    (then_orders, then_age), (orders, age) = looks(start), looks(first)
    customers = (
        current_orders(raw_orders, "customer", "ordered_at")
        .where(F.col("customer").isNotNull())
        .groupBy(F.col("customer").alias("customer_id"))
        .agg(
            then_orders.alias("then_orders"),
            F.when(F.min(day) < F.lit(start), then_age).alias("then_age"),
            (F.count_if((day >= F.lit(start)) & (day < F.lit(first))) > 0).alias("came_back"),
            orders.alias("orders"),
            F.when(F.min(day) < F.lit(first), age).alias("age"),
            (F.count_if((day >= F.lit(first)) & (day < F.lit(first + dt.timedelta(DAYS)))) > 0).alias("returned"),
        )
    )
    learned = customers.where("then_age is not null").groupBy("then_orders", "then_age").agg(F.count(F.lit(1)).alias("n"), F.count_if("came_back").alias("back"))
    counts = {(r.then_orders, r.then_age): (r.n, r.back) for r in learned.collect()}
    rates = raw_orders.sparkSession.createDataFrame(return_rates(counts), "orders int, age int, return_chance double")
    return customers.where("age is not null").join(F.broadcast(rates), ["orders", "age"]).select("customer_id", "return_chance", "returned")
