"""Business settings shared by the report jobs.

Every date, zone, tariff constant and safety figure a job uses is a field
here, so a run is fully described by its settings value and the tables it
reads. The defaults describe the reporting period the stored exports cover
(orders from March to September 2025).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def day_range(first: str, last: str) -> list[str]:
    """Inclusive list of ISO days from ``first`` to ``last``."""
    a = dt.date.fromisoformat(first)
    b = dt.date.fromisoformat(last)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


@dataclass(frozen=True)
class ReportSettings:
    # demand
    target_date: str = "2025-09-30"
    windows: tuple[int, ...] = (7, 14, 28, 60, 90)
    top_k: int = 3
    peak_days: int = 28
    # report days of the purchase plan and the profit report
    report_first: str = "2025-09-24"
    report_last: str = "2025-09-30"
    # inventory rules
    safety_days: int = 40
    overseas_peak_days: int = 15
    transit_days: int = 20
    rouble_per_yuan: float = 11.5
    # logistics
    logistics_first: str = "2025-08-25"
    logistics_last: str = "2025-09-07"
    tariff_boundary: str = "2025-09-01"
    flat_fee_per_unit: int = 11
    delivery_charge_type: str = "Доставка покупателю"
    cancelled_status: str = "已取消"
    hours_zone: str = "Asia/Shanghai"
    min_hours: int = 29
    max_hours: int = 61
    # advertising
    ad_first: str = "2025-09-01"
    ad_last: str = "2025-09-30"
    blocked_campaigns: tuple[str, ...] = ("5000000001",)
    # transit channel names as the own-stock sheet writes them
    channel_names: dict = field(
        default_factory=lambda: {"express": "7日达", "fast": "普快", "slow": "普慢"}
    )

    @property
    def report_days(self) -> list[str]:
        return day_range(self.report_first, self.report_last)

    @property
    def logistics_days(self) -> list[str]:
        return day_range(self.logistics_first, self.logistics_last)


DEFAULT = ReportSettings()
