"""Run configuration: column names, horizons, thresholds and dates.

Defaults are the production values of the HCM churn model.  Every operator
takes a spec, so another business line or run date is a different spec, not
different code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Product families that are managed bureau services rather than software
# subscriptions; churn work leaves them out.
BUREAU_FAMILIES = ("Bureau Domestic", "Bureau International")

# The grain of the revenue panel and its key without the month.
KEY = ("product_family", "product_group", "parent_id", "child_id")
GRAIN = KEY + ("month",)

# Labels of the feature matrix; the model target is the last one.
LABELS = ("customer_churn", "product_churn", "customer_or_product_churn")
TARGET = "customer_or_product_churn"

# Event kinds: a customer churn, a product downgrade, and either of them.
KINDS = ("churn", "downgrade", "any")
KIND_LABEL = {"churn": "customer_churn", "downgrade": "product_churn", "any": "customer_or_product_churn"}


def first_of_month(day: dt.date) -> dt.date:
    return dt.date(day.year, day.month, 1)


def add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class PanelSpec:
    """How to read the revenue panel for one business line and run date.

    ``as_of`` is the run date.  Training keeps months up to its month minus
    ``train_lag``; scoring up to its month minus ``score_lag``.  Events count
    when the product's last month is before the as-of month minus one, so the
    lapse month itself has been billed.
    """

    division: str = "HCM"
    excluded_families: tuple[str, ...] = BUREAU_FAMILIES
    as_of: dt.date = dt.date(2021, 8, 15)
    train_lag: int = 2
    score_lag: int = 1
    min_year: int = 2018
    near: int = 3
    far: int = 12

    def cutoff(self, lag: int | None = None) -> dt.date:
        """Last closed month for ``lag`` (training lag by default)."""
        return add_months(first_of_month(self.as_of), -(self.train_lag if lag is None else lag))

    @property
    def event_before(self) -> dt.date:
        """Events need product_last_month strictly before this month."""
        return add_months(first_of_month(self.as_of), -1)

    @property
    def min_month(self) -> dt.date:
        return dt.date(self.min_year, 1, 1)


@dataclass(frozen=True)
class SplitSpec:
    """Research time split and the parent-grouped split within it."""

    start: dt.date = dt.date(2019, 4, 1)
    cut: dt.date = dt.date(2020, 2, 1)
    end: dt.date = dt.date(2020, 6, 1)
    horizon: int = 12
    test_fraction: float = 0.2
    validation_fraction: float = 0.2
    seed: int = 0
    validation_seed: int = 1
    churn_weight: float = 12.0


@dataclass(frozen=True)
class ProfileSpec:
    """Which customer profile rows belong to the business line."""

    division: str = "HCM"
    # Columns the modelling matrix takes from the profile.
    model_columns: tuple[str, ...] = field(
        default=(
            "company_size",
            "nps_classification",
            "industry",
            "sector",
            "l12m_ticket_count",
            "interaction_change",
            "l12m_escalation_flag",
            "customer_discount_pct_of_arr",
            "l12m_delta_usage_pct",
            "avg_time_to_agree_renewal_in_months",
        )
    )
