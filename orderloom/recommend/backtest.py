"""Monthly backtest of the popularity baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators.history import (
    PAIR_KEY,
    identified,
    filter_catalog_orders,
    with_last_date,
)
from orderloom.plans.joins import join_lookup, join_vectors
from orderloom.plans.ordering import rank_globally, rank_in_group
from orderloom.plans.scratch import ScratchTable, frees_scratch, materialize
from orderloom.plans.sizing import (
    estimate_memory_bound_task_count,
    materialize_if_large,
)
from orderloom.recommend.popularity import popularity_order, first_unseen_ranks
from orderloom.sources.catalog import listed_codes
from orderloom.sources.datasets import CATALOG_LINES, ORDER_RECORDS, Locations

# Approximate growth of a pair when joined with its user's later months or recommendations.
_GROWTH_FACTOR = 4


@frees_scratch
def monthly_backtest(spark: SparkSession, data: Locations, *, k: int = 10) -> DataFrame:
    """Measure how many of each month's new user-product pairs the popularity baseline predicts.

    A pair is new in the month of its earliest valid order. Each user with a new pair is
    recommended the ``k`` unseen catalogue products with the most pairs before that month. All
    months are computed together, and no month uses data from a later one.
    """
    catalog_codes = ScratchTable(listed_codes(CATALOG_LINES.read(spark, data)))
    orders = with_last_date(
        filter_catalog_orders(
            identified(ORDER_RECORDS.read(spark, data)), catalog_codes.rows
        )
    )
    first_date = F.min("last_date")
    order_month = F.lpad(
        (F.year(first_date) * 100 + F.month(first_date)).cast("string"), 6, "0"
    )
    dated_pairs = materialize(
        orders.groupBy(*PAIR_KEY).agg(order_month.alias("order_month")).dropna()
    )
    months = dated_pairs.select("order_month").distinct()
    months = ScratchTable(rank_globally(months, ["order_month"], "month"))
    pairs = materialize(join_lookup(dated_pairs, months.rows, "order_month"))
    monthly_ranks = materialize(
        _monthly_popularity_ranks(pairs, months.n_rows, catalog_codes.n_rows)
    )

    user_month_key = ["user_no", "month"]
    n_tasks = estimate_memory_bound_task_count(pairs, _GROWTH_FACTOR)
    user_months = materialize(pairs.select(*user_month_key).distinct())
    # collect_list is safe here: each list is bounded by the number of calendar months.
    months_by_user = materialize_if_large(
        user_months.groupBy("user_no").agg(F.collect_list("month").alias("months"))
    )
    later_month = F.explode(F.filter("months", lambda month: month > F.col("month")))
    histories = join_lookup(pairs, months_by_user, "user_no", n_tasks=n_tasks)
    histories = histories.select(*PAIR_KEY, later_month.alias("month"))
    seen_ranks = join_vectors(histories, monthly_ranks, ["month", "product_code"])
    recommendations = first_unseen_ranks(user_months, seen_ranks, k)

    ranked_pairs = join_lookup(
        pairs, monthly_ranks, ["month", "product_code"], "left"
    ).drop("product_code")
    is_recommended = F.array_contains("places", F.col("place"))
    user_month_stats = (
        join_lookup(ranked_pairs, recommendations, user_month_key, n_tasks=n_tasks)
        .groupBy(*user_month_key, "order_month")
        .agg(
            F.count("*").alias("n_new_pairs"),
            F.count_if(is_recommended).alias("n_hits"),
        )
    )
    is_hit = F.col("n_hits") > 0
    return user_month_stats.groupBy("order_month").agg(
        F.sum("n_new_pairs").alias("n_new_pairs"),
        F.count("*").alias("n_users"),
        F.sum("n_hits").alias("n_hits"),
        F.count_if(is_hit).alias("n_hit_users"),
        F.avg(is_hit.cast("double")).alias("hit_rate"),
    )


def _monthly_popularity_ranks(
    pairs: DataFrame, n_months: int, n_products: int
) -> DataFrame:
    """Return each product's rank (``place``) per ``month``, by pair count in all earlier months."""
    product_window = Window.partitionBy("product_code").orderBy("month")
    totals = pairs.groupBy("product_code", "month").count()
    totals = totals.withColumns(
        {
            "n_users": F.sum("count").over(product_window),
            "valid_until": F.lead("month", default=n_months).over(product_window),
        }
    )
    prior_totals = totals.filter(F.col("month") < n_months).withColumn(
        "month", F.explode(F.sequence(F.col("month") + 1, "valid_until"))
    )
    ranked = rank_in_group(prior_totals, "month", popularity_order(), n_products)
    return ranked.select(
        "month", "product_code", F.col("rank").cast("bigint").alias("place")
    )
