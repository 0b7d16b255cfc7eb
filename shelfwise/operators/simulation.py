"""Day-by-day supply of clusters from a seller's own stock, for ``mapInPandas``.

Self-contained (standard library, numpy and pandas only) so it can be shipped
to Python workers by value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd

SCHEMA = (
    "product_id string, cluster string, day date, opening bigint, arrivals bigint, demand bigint, sold bigint, "
    "closing bigint, moved bigint, on_the_way bigint, cover_days double, own_stock bigint, purchased bigint"
)


def supply_clusters(parts: Iterator[pd.DataFrame], start: dt.date, horizon: int, transfer_days: int,
                    purchase_days: int) -> Iterator[pd.DataFrame]:
    """Simulates all products of a batch at once; yields one frame per day.

    A row holds a product with equally long lists for its clusters. Each day
    arrivals are added and demand is served. A cluster whose stock and transfers
    fall below its safety and transfer days of demand asks for the gap; if the
    product's own stock is too small, every cluster gets its share of it. The
    seller buys what all stock and orders of the product lack of the demand over
    safety, transfer and purchase days. ``own_stock`` (after the transfers) and
    ``purchased`` are the product's, alike in all its clusters. ``cover_days`` is
    null without demand.
    """
    for part in parts:
        if part.empty:
            continue
        demand, on_hand, inbound, safety = (
            np.stack(part[c].to_numpy()).astype(np.int64) for c in ("velocity", "fbo_available", "fbo_inbound", "safety_days"))
        names = np.concatenate(part["cluster"].to_numpy())
        products = np.repeat(part["product_id"].to_numpy(), demand.shape[1])
        own = part["own_ready"].to_numpy(np.int64).copy()
        moves = np.zeros((horizon + transfer_days + 1, *demand.shape), np.int64)
        purchases = np.zeros((horizon + purchase_days + 1, len(part)), np.int64)
        moves[transfer_days] = on_the_way = inbound
        purchases[purchase_days] = bought = part["own_coming"].to_numpy(np.int64)
        cluster_target = (safety + transfer_days) * demand
        product_target = (cluster_target + purchase_days * demand).sum(axis=1)
        for t in range(horizon):
            own, bought = own + purchases[t], bought - purchases[t]
            opening, on_the_way = on_hand + moves[t], on_the_way - moves[t]
            sold = np.minimum(opening, demand)
            on_hand = opening - sold
            wanted = np.maximum(0, cluster_target - on_hand - on_the_way)
            total = wanted.sum(axis=1)
            moved = wanted * np.minimum(own, total)[:, None] // np.maximum(total, 1)[:, None]
            own, on_the_way = own - moved.sum(axis=1), on_the_way + moved
            moves[t + transfer_days] += moved
            purchased = np.maximum(0, product_target - own - bought - (on_hand + on_the_way).sum(axis=1))
            bought = bought + purchased
            purchases[t + purchase_days] += purchased
            cover = np.where(demand > 0, on_hand / np.maximum(demand, 1), np.nan)
            each = {"opening": opening, "arrivals": moves[t], "demand": demand, "sold": sold, "closing": on_hand,
                    "moved": moved, "on_the_way": on_the_way, "cover_days": cover}
            yield pd.DataFrame({
                "product_id": products, "cluster": names, "day": start + dt.timedelta(days=t),
                **{name: values.ravel() for name, values in each.items()},
                "own_stock": np.repeat(own, demand.shape[1]), "purchased": np.repeat(purchased, demand.shape[1])})
