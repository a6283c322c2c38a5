"""Accounts connected by alerts, directly or through others."""

import random

from marketpulse.operators import rings


def _plain(alerts):
    """Groups of accounts, merged one alert at a time."""
    groups = []
    for _, uids in alerts:
        joined = set(uids).union(*[g for g in groups if g & set(uids)])
        groups = [g for g in groups if not g & joined] + [joined]
    return {(u, min(g), len(g), len({m for m, uids in alerts if g & set(uids)})) for g in groups for u in g}


def _check(spark, alerts):
    table = spark.createDataFrame(alerts, "mid string, uids array<string>")
    assert {tuple(r) for r in rings.coupon_rings(table).collect()} == _plain(alerts)


def test_rings_equal_merged_groups(spark):
    _check(spark, [("m", ["1", "2", "3"]), ("n", ["3", "4", "5"]), ("m", ["6", "7", "8"]), ("m", ["6", "7", "8"]), ("o", ["9"])])
    _check(spark, [])
    dice = random.Random(5)
    _check(spark, [(f"m{i % 7}", sorted({str(dice.randrange(150)) for _ in range(3)})) for i in range(70)])


def test_a_long_chain_is_one_ring(spark):
    order = list(range(100, 200))
    random.Random(3).shuffle(order)
    _check(spark, [("m", sorted(map(str, pair))) for pair in zip(order, order[1:])])
