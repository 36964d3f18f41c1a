"""Allocating offers within budgets."""

from __future__ import annotations

import itertools
import os
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from reachwise.plans import allocation
from tests.conftest import data_dir


def test_allocation_is_the_best_of_all():
    rng = random.Random(3)
    for _ in range(150):
        classes, places = rng.randint(1, 4), np.array([rng.randint(0, 3) for _ in range(3)])
        worths = np.array([[rng.randint(0, 4) * w for w in (4, 2, 1)] for _ in range(classes)])
        sizes = np.array([rng.randint(1, 2) for _ in range(classes)])
        members = np.repeat(np.hstack([worths, np.zeros((classes, 1), int)]), sizes, axis=0)
        best = max(sum(members[m, o] for m, o in enumerate(given)) for given in itertools.product(range(4), repeat=len(members))
                   if all(given.count(o) <= places[o] for o in range(3)))
        taken = allocation.allocate(worths, sizes, places)
        assert (taken >= 0).all() and (taken.sum(1) == sizes).all() and (taken.sum(0)[:3] <= places).all()
        assert (taken[:, :3] * worths).sum() == best


def test_budgets_hold_for_equal_and_for_real_accounts(spark):
    same = spark.range(3000).select(F.col("id").cast("string").alias("account_id"), *[F.lit(p).cast("decimal(4,2)").alias(c) for c, p in (
        ("p_over", "0.30"), ("p_under", "0.60"), ("p_less", "0.20"))])
    got = allocation.allocate_offers(same, allocation.SEASONAL_OFFERS, 10).groupBy("offer").count().collect()
    count = {r["offer"]: r["count"] for r in got}
    assert sum(count.values()) == 3000 and all(limit - 3 <= count[o] <= limit for o, limit in (
        ("SPEND_MORE_OVER", 300), ("SPEND_MORE_UNDER", 300), ("SPEND_LESS", 600)))
    rows = allocation.campaign_allocation(spark, os.path.join(data_dir(), "sf0.01")).collect()
    assert len({r.account_id for r in rows}) == len(rows) > 100
    for offer in allocation.SEASONAL_OFFERS:
        given = [r for r in rows if r.offer == offer.name]
        assert given and sum(r.cost for r in given) <= 10 * len(rows)
    assert all((r.cost is None) == (r.worth is None) == (r.offer is None) for r in rows) and max(r.worth or 0 for r in rows) > Decimal(500)
    assert allocation.allocate_offers(same.limit(0), allocation.SEASONAL_OFFERS, 10).count() == 0
