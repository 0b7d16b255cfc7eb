"""Product classes and common baskets on made-up lines."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from shelfwise.operators.running import total_before
from shelfwise.plans.assortment import bought_together, classify_products
from shelfwise.plans.reviews import restated_revenue

FACTS = "order_id string, product_id string, day date, units long, amount string, status string"


def test_running_total_equals_a_plain_one(spark):
    draw = random.Random(1)
    rows = [(i, draw.randint(-5, 50)) for i in range(3000)]
    draw.shuffle(rows)
    found = total_before(spark.createDataFrame(rows, "id long, v long").repartition(13), [F.col("v").desc(), F.col("id")], "v", "before")
    assert found.count() == len(rows)
    want, total = {}, 0
    for i, v in sorted(rows, key=lambda r: (-r[1], r[0])):
        want[i] = total
        total += v
    assert {r["id"]: r["before"] for r in found.collect()} == want
    assert total_before(spark.createDataFrame([], "id long, v long"), [F.col("id")], "v", "before").count() == 0


def test_classes_by_hand(spark):
    """Four weeks; a sells steadily and brings 80%, b once, c is cancelled, d sells nothing of worth."""
    monday = dt.date(2025, 3, 3)
    rows = [("o", "a", monday + dt.timedelta(days=7 * w), 5, "20", None) for w in range(4)]
    rows += [("o", "b", monday, 4, "15.00", "x"), ("o", "c", monday, 4, "15.00", " 已取消 "), ("o", "d", monday, 1, "5", "x"), ("o", "e", monday, 0, None, "x"),
             ("o", "late", dt.date(2025, 3, 31), 1, "1", "x")]
    found = {r["product_id"]: tuple(r)[1:] for r in classify_products(spark.createDataFrame(rows, FACTS), "2025-03-03", "2025-03-30").collect()}
    assert {p: (r[2], r[4]) for p, r in found.items()} == {"a": ("A", "X"), "b": ("B", "Z"), "d": ("C", "Z"), "e": ("C", "Z")}
    assert found["a"][1] == 0 and found["b"][1] == 0.8 and found["b"][3] == 3 ** 0.5 and found["e"][3] is None


def test_pairs_equal_a_plain_count_also_in_a_huge_order(spark):
    draw = random.Random(2)
    baskets = {f"o{i}": {f"p{draw.randint(0, 40)}" for _ in range(draw.randint(1, 6))} for i in range(300)} | {"huge": {f"p{i}" for i in range(1200)}}
    rows = [(o, p, None, 1, "1", None) for o, ps in baskets.items() for p in ps] * 2 + [("o1", "gone", None, 1, "1", "已取消")]
    found = bought_together(spark.createDataFrame(rows, FACTS), basket_slice=100).collect()
    want = Counter(pair for ps in baskets.values() for pair in combinations(sorted(ps), 2))
    each = Counter(p for ps in baskets.values() for p in ps)
    assert {(r["product_a"], r["product_b"]): r["orders_together"] for r in found} == want and len(found) == len(want)
    for r in found[:50]:
        assert (r["orders_a"], r["orders_b"]) == (each[r["product_a"]], each[r["product_b"]])
        assert abs(r["lift"] - r["orders_together"] * 301 / r["orders_a"] / r["orders_b"]) < 1e-9


def test_restatement_by_hand(spark):
    def line(batch, row, order, status, amount, product="5.0"):
        return batch, row, order, "s", "2025-09-01 10:00:00", "f", product, status, amount
    rows = [line(1, 1, "a", "运输中", "10.00"), line(2, 1, "a", " 已取消", "0.00"), line(2, 1, "a", " 已取消", "0.00"),
            line(1, 2, "b", None, "7"), line(1, 3, "c", "已取消", "3"), line(3, 1, "c", "已送达", "3.50", "6")]
    table = spark.createDataFrame(rows, "batch_id long, row_no long, order_id string, shipment_id string, ordered_at string, offer_id string, "
                                        "product_id string, status string, amount string")
    (found,) = restated_revenue(table).collect()
    assert tuple(map(str, found)) == ("2025-09-01", "5", "3", "2", "17.00", "10.50", "-6.50")
