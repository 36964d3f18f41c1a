"""Which of several offers each account gets, when every offer has a budget.

A price per offer decides: an account takes the offer whose worth exceeds its price most, or
none. The lowest sum of what accounts gain and offers earn gives the prices at which the best
allocation fits the budgets. Worths depend on scores of two decimals, so accounts fall into at
most a million classes however many there are, and the search needs only their sizes.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise.functions.columns import HASH_BITS, MONEY, salted_hash
from reachwise.plans.audiences import eligible_base, seasonal_scores
from reachwise.session import materialize
from reachwise.sources.tables import Tables

BUCKET_BITS = 16


@dataclass(frozen=True)
class Offer:
    """An offer: the score that predicts it, its worth at a score of 1, and what it costs."""

    name: str
    score: str
    worth: int
    cost: int


SEASONAL_OFFERS = (Offer("SPEND_MORE_OVER", "p_over", 2000, 100), Offer("SPEND_MORE_UNDER", "p_under", 1000, 100),
                   Offer("SPEND_LESS", "p_less", 500, 50))


def best_prices(worths: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whole prices at which demand meets the places of each offer.

    ``worths`` has a row per class and a column per offer. The sum that is minimised is convex,
    and with whole worths some whole prices reach its minimum. All groups of prices are moved up
    or down together, in steps that are halved when none helps.
    """
    def total(prices: np.ndarray) -> int:
        return int((np.maximum((worths - prices).max(1), 0) * sizes).sum() + places @ prices)

    moves = [np.array(m) * sign for m in itertools.product((0, 1), repeat=len(places)) if any(m) for sign in (1, -1)]
    prices, step = np.zeros(len(places), np.int64), 1 << int(worths.max(initial=1)).bit_length()
    lowest = total(prices)
    while step:
        tried = [np.maximum(prices + step * move, 0) for move in moves]
        sums = [total(p) for p in tried]
        if min(sums) < lowest:
            lowest, prices = min(sums), tried[sums.index(min(sums))]
        else:
            step //= 2
    return prices


def settle(sizes: list[int], choices: list[list[int]], least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many of each group take which of their equally good options, so that all options' limits hold.

    Starts with everyone's first choice. Then members are moved along chains of options, from
    where there are too many to where there is room, until every limit holds.
    """
    taken = np.zeros((len(sizes), len(most)), np.int64)
    for group, (size, options) in enumerate(zip(sizes, choices, strict=True)):
        taken[group, options[0]] = size
    while True:
        load = taken.sum(0)
        over, under = load > most, load < least
        if not over.any() and not under.any():
            return taken
        giving = load - np.where(over, most, least) if over.any() else load - least
        room = np.where(under, least, most) - load if under.any() else most - load
        sources = over if over.any() else giving > 0
        targets = under if under.any() and not over.any() else room > 0
        paths = [[(int(s), -1)] for s in np.flatnonzero(sources)]
        seen = {p[0][0] for p in paths}
        for path in paths:  # grows while it is read: a breadth-first search
            at = path[-1][0]
            if targets[at] and len(path) > 1:
                break
            for group, options in enumerate(choices):
                for option in options if taken[group, at] else ():
                    if option not in seen:
                        seen.add(option)
                        paths.append([*path, (option, group)])
        else:
            raise ValueError("the limits can't be met")
        steps = [(a[0], b[0], b[1]) for a, b in zip(path, path[1:])]
        moved = min(giving[path[0][0]], room[path[-1][0]], *(taken[group, a] for a, _, group in steps))
        for a, b, group in steps:
            taken[group, a] -= moved
            taken[group, b] += moved


def allocate(worths: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Members of each class that get each offer (last column: none), for the highest total worth."""
    offers = len(places)
    prices = best_prices(worths, sizes, places)
    gains = np.hstack([worths - prices, np.zeros((len(worths), 1), np.int64)])
    best = gains == gains.max(1, keepdims=True)
    groups, of_class = np.unique(best, axis=0, return_inverse=True)
    of_class = of_class.reshape(-1)
    together = [int(sizes[of_class == g].sum()) for g in range(len(groups))]
    choices = [np.flatnonzero(g)[::-1].tolist() for g in groups]
    everyone = int(sizes.sum())
    taken = settle(together, choices, np.append(np.where(prices > 0, np.minimum(places, everyone), 0), 0), np.append(places, everyone))
    out = np.zeros((len(worths), offers + 1), np.int64)
    for group, counts in enumerate(taken):
        members = np.flatnonzero(of_class == group)
        ends = np.cumsum(sizes[members])
        borders = np.concatenate([[0], np.cumsum(counts)])
        for k in range(offers + 1):  # classes and offers laid out on one line, and their overlaps measured
            low, high = np.maximum(ends - sizes[members], borders[k]), np.minimum(ends, borders[k + 1])
            out[members, k] = np.maximum(high - low, 0)
    return out


def allocate_offers(accounts: DataFrame, offers: Sequence[Offer], budget_per_account: int) -> DataFrame:
    """Add offer, cost and worth to ``accounts`` (account_id and the offers' scores, from 0 to 1).

    Each offer's budget is ``budget_per_account`` times the number of accounts. Where only some
    accounts of a class get an offer, a hash of their id decides, in 65,536 steps: at most one
    step's accounts go without, so that no budget is exceeded.
    """
    spark = accounts.sparkSession
    keys = [o.score for o in offers]
    points = accounts.select("account_id", *[F.round(F.coalesce(k, F.lit(0)) * 100).cast("int").alias(k) for k in keys])
    points = materialize(points)
    classes = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).toArrow()
    scores = np.stack([classes[k].to_numpy() for k in keys], 1).astype(np.int64)
    sizes = classes["n"].to_numpy().astype(np.int64)
    places = np.array([budget_per_account * int(sizes.sum()) // o.cost for o in offers])
    taken = allocate(scores * np.array([o.worth for o in offers]), sizes, places)
    ends = np.cumsum(taken, 1)
    rows = [(*map(int, s), [int(x) for x in e]) for s, e in zip(scores, ends)]
    plan = spark.createDataFrame(rows, ", ".join(f"{k} int" for k in keys) + ", ends array<bigint>")
    bucket = F.shiftright(salted_hash("offer allocation", "account_id"), HASH_BITS - BUCKET_BITS)
    placed = points.withColumn("_bucket", bucket)
    # A class's buckets in a row: those that lie wholly within an offer's share of it get the offer.
    filled = placed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    split = F.size(F.array_distinct("ends")) > 1 + F.when(F.get("ends", F.lit(0)) > 0, 0).otherwise(1)
    start = lambda k: F.get("ends", F.lit(k - 1)) if k else F.lit(0)
    inside = [(F.col("_upto") - F.col("_n") >= start(k)) & (F.col("_upto") <= F.get("ends", F.lit(k))) for k in range(len(offers))]
    whole = [(F.get("ends", F.lit(k)) > start(k)) for k in range(len(offers))]
    number = lambda tests: reduce(lambda c, k: c.when(tests[k], k), range(1, len(offers)), F.when(tests[0], 0))
    one = placed.join(plan.where(~split), keys).withColumn("_offer", number(whole)).select("account_id", *keys, "_offer")
    shared = filled.join(plan.where(split), keys).withColumn("_upto", upto).withColumn("_offer", number(inside))
    some = placed.join(shared.select(*keys, "_bucket", "_offer"), [*keys, "_bucket"]).select("account_id", *keys, "_offer")
    pick = lambda values: F.get(F.array(*values), F.col("_offer"))
    return one.unionByName(some).select(
        "account_id", pick([F.lit(o.name) for o in offers]).alias("offer"),
        pick([F.lit(o.cost) for o in offers]).cast(MONEY).alias("cost"),
        pick([F.col(o.score) * o.worth / 100 for o in offers]).cast(MONEY).alias("worth"))


def campaign_allocation(spark: SparkSession, root: str) -> DataFrame:
    """One offer or none for every eligible seasonal account, for the most expected extra spend."""
    highest = [F.max(o.score).alias(o.score) for o in SEASONAL_OFFERS]
    scores = seasonal_scores(Tables(spark, root)).groupBy("account_id").agg(*highest)
    accounts = eligible_base(spark, root).select("account_id").join(scores, "account_id", "left")
    return allocate_offers(accounts, SEASONAL_OFFERS, budget_per_account=10)
