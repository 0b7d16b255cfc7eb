"""The stored template-ad table under replays and later reports (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from shelfwise.plans.ad_store import refresh_template_ads, template_ad_store_refresh
from shelfwise.plans.ads import TEMPLATE_METRICS, load_template_ads

COLUMNS = ["report_id", "position", "campaign_id", "date", "date_from", "date_to", "sku", "title", "search_query", *TEMPLATE_METRICS]


def reports(spark, rows):
    """Rows of (report, position, date, sku, views, money spent); other metrics are 1."""
    day = dt.date(2025, 9, 1)
    full = []
    for report, position, date, sku, views, spent in rows:
        metrics = {**dict.fromkeys(TEMPLATE_METRICS, "1"), "views": views, "money_spent": spent}
        full.append((report, position, 7, date, day, day, sku, "lamp", None, *[metrics[m] for m in TEMPLATE_METRICS]))
    text = {"report_id": "long", "position": "long", "campaign_id": "long", "date_from": "date", "date_to": "date"}
    return spark.createDataFrame(full, ", ".join(f"{c} {text.get(c, 'string')}" for c in COLUMNS))


def files_of(path, day):
    return sorted(os.listdir(os.path.join(path, f"day={day}")))


def test_replays_change_nothing_and_absent_fields_survive(spark, scratch):
    path = os.path.join(scratch, "template-ads")
    campaigns = spark.createDataFrame([(7, "autumn", "running")], "campaign_id long, title string, state string")

    def refresh(rows):
        counts = [tuple(r) for r in refresh_template_ads(spark, path, reports(spark, rows), campaigns).orderBy("report_id").collect()]
        return counts, {(str(r["day"]), r["sku"]): (r["report_id"], int(r["views"]), r["money_spent"]) for r in spark.read.parquet(path).collect()}

    first = [(1, 1, "01.09.2025", "a", "10", "5,50"), (1, 2, "02.09.2025", "a", "20", "6,00"), (1, 3, "unreadable", "a", "3", "1"),
             (1, 4, "02.09.2025", None, "9", "9")]
    counts, before = refresh(first)
    assert counts == [(1, 4, 3, 0, 0)] and before[("None", "a")] == (1, 3, Decimal("1"))
    assert refresh(first) == ([(1, 4, 0, 3, 0)], before)
    untouched = files_of(path, "2025-09-01")

    # the second report has no spend at all; in the third, one row has none
    later = [(2, 1, "02.09.2025", "a", "25", None), (2, 2, "02.09.2025", "b", "1", None),
             (3, 1, "02.09.2025", "b", "1", "4"), (3, 2, "02.09.2025", "a", "25", "6")]
    counts, after = refresh(later)
    assert counts == [(2, 2, 1, 1, 1), (3, 2, 0, 2, 1)]
    assert after == {**before, ("2025-09-02", "a"): (3, 25, Decimal("6")), ("2025-09-02", "b"): (3, 1, Decimal("4"))}
    assert files_of(path, "2025-09-01") == untouched
    assert refresh(later) == ([(2, 2, 0, 2, 0), (3, 2, 0, 2, 0)], after)
    assert refresh(first)[1] == after  # an older report never takes over


def test_refreshed_table_is_the_loaded_table(spark, odd_dir, scratch):
    path = os.path.join(scratch, "template-ads")
    counts = template_ad_store_refresh(spark, odd_dir, path).collect()
    stored, loaded = spark.read.parquet(path), load_template_ads(spark, odd_dir)
    assert sum(r["inserted"] for r in counts) == loaded.count()
    assert stored.select(*loaded.columns).exceptAll(loaded).count() == 0 and stored.count() == loaded.count()
