"""Analyst target operators: newest targets, research house coverage and best projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfel.functions.clock import warsaw_day
from portfel.operators.profit import executed_orders
from portfel.operators.ranking import top_with_ties


def latest_price_targets(targets: DataFrame) -> DataFrame:
    """The newest target of each house for each instrument, with the pair's target count.

    Among targets of the newest date the greatest upside wins, a null upside
    losing to any value.
    """
    dated = targets.filter(F.col("created_by").isNotNull() & F.col("created_at").isNotNull())
    return dated.groupBy("instrument", "created_by").agg(
        F.max(F.struct("created_at", "upside")).alias("t"),
        F.count(F.lit(1)).alias("targets"),
    ).select("instrument", "created_by", F.col("t.created_at").alias("created_at"),
             F.col("t.upside").alias("upside"), "targets")


def house_coverage(targets: DataFrame, priced: DataFrame) -> DataFrame:
    """Per research house: targets published, instruments covered, date range, targets priced."""
    published = targets.groupBy("created_by").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_distinct("instrument").alias("instruments"),
        F.min("created_at").alias("first_target"),
        F.max("created_at").alias("last_target"))
    priced_counts = priced.groupBy("created_by").agg(
        F.count("actual_price").alias("priced"))
    joined = published.join(priced_counts,
                            published["created_by"].eqNullSafe(priced_counts["created_by"]), "left")
    return joined.select(published["created_by"], "targets", "instruments", "first_target",
                         "last_target", F.coalesce(F.col("priced"), F.lit(0)).alias("priced"))


def targets_without_quote(targets: DataFrame, session_quotes: DataFrame) -> DataFrame:
    """Instruments named by targets with no quote of exactly that text in the session."""
    named = targets.groupBy("instrument").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_distinct("created_by").alias("houses"))
    quoted = session_quotes.select("instrument")
    return named.join(quoted, "instrument", "left_anti")


def best_upside_per_instrument(upside: DataFrame) -> DataFrame:
    """Best projected net profit per instrument, how many targets reach it, and their best return.

    Aggregates first per (instrument, net_profit), then per instrument, so
    both steps combine partial results on the map side.
    """
    valued = upside.filter(F.col("net_profit").isNotNull())
    per_value = valued.groupBy("instrument", "net_profit").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("pct_change").alias("pct"),
        F.max("upside").alias("up"))
    return per_value.groupBy("instrument").agg(
        F.max(F.struct("net_profit", "n", "pct", "up")).alias("b"),
        F.sum("n").cast("bigint").alias("targets"),
    ).select("instrument", F.col("b.net_profit").alias("best_net_profit"),
             F.col("b.pct").alias("best_pct_change"), F.col("b.up").alias("best_upside"),
             F.col("b.n").alias("best_targets"), "targets")


def top_upside_targets(upside: DataFrame, k: int = 50) -> DataFrame:
    """Targets whose projected net profit ranks within the top ``k``; ties and repeats kept."""
    return top_with_ties(upside, "net_profit", k).select(
        "rank", "instrument", "net_profit", "pct_change", "upside", "actual_price",
        "created_by", "created_at")


def analyst_track_record(targets: DataFrame, orders: DataFrame, days_allowed: int = 365) -> DataFrame:
    """Per research house: targets published, and of those above the price then, how many were reached, missed or are open.

    A target is reached if an order within ``days_allowed`` days after publication has at least its price,
    missed if the market has since traded for that long, else open. ``mean_days`` is the mean time to reach one.
    An instrument's trading history is one row holding its newest and highest price of each day.
    """
    trades = executed_orders(orders).filter("filled_quantity > 0 and price is not null and submission_time is not null")
    daily = trades.groupBy("instrument", warsaw_day(F.col("submission_time")).alias("day")).agg(
        F.max(F.struct("submission_time", "price")).alias("newest"), F.max("price").alias("highest"))
    day = F.struct("day", F.col("newest.price").cast("double").alias("close"), F.col("highest").cast("double").alias("high"))
    history = daily.groupBy("instrument").agg(F.sort_array(F.collect_list(day)).alias("history"))
    newest_day = trades.agg(F.max(warsaw_day(F.col("submission_time")))).scalar()
    published, last_day = F.col("created_at"), F.date_add("created_at", days_allowed)
    start = F.try_element_at(F.filter("history", lambda d: d["day"] <= published), F.lit(-1))["close"]
    hit = F.try_element_at(F.filter("history", lambda d: (d["day"] > published) & (d["day"] <= last_day)
                                    & (d["high"] >= F.col("upside"))), F.lit(1))["day"]
    complete = targets.select("instrument", "upside", "created_by", "created_at").na.drop().distinct()
    judged = complete.join(history, "instrument", "left").select(
        "created_by", (F.col("upside") > start).alias("judged"), F.date_diff(hit, published).alias("days"),
        (newest_day >= last_day).alias("over"))
    reached, rest = F.col("judged") & F.col("days").isNotNull(), F.col("judged") & F.col("days").isNull()
    return judged.groupBy("created_by").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count(F.when(reached, 1)).alias("reached"),
        F.count(F.when(rest & F.col("over"), 1)).alias("missed"),
        F.count(F.when(rest & ~F.col("over"), 1)).alias("open"),
        F.avg(F.when(reached, F.col("days"))).alias("mean_days"))
