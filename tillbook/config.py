"""Business constants shared by the models, gathered in one configuration object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RetailConfig:
    """Dates, source tags and business rates used by the models.

    ``as_of`` replaces the clock: every trailing period, age and recency is
    measured from it, so a run is reproducible.
    """

    as_of: dt.date = dt.date(2025, 1, 1)
    # First day kept in the sales ledger; the 2019-2020 archive starts here.
    ledger_start: dt.date = dt.date(2019, 1, 1)
    # First day of the live ledger; earlier days come from the archive.
    live_start: dt.date = dt.date(2021, 1, 1)
    # First posting day of the retail payment summary.
    payments_start: dt.date = dt.date(2022, 3, 1)
    # Trailing windows, in months.
    frequency_months: int = 12
    target_months: int = 6
    history_years: int = 5
    # Source-system tags used in surrogate keys (`<tag>||<code>`).
    retail_tag: str = "RETAIL"
    services_tag: str = "SERVICES"
    # The retailer's own name; emails that contain it are not customer emails.
    house_token: str = "lumora"
    # Country written into the store directory.
    country: str = "BRASIL"
    # Store that acts as the distribution centre, and the purchases account.
    dc_store: str = "2"
    walk_in_customer: str = "1"
    purchase_account: int = 4
    # P&L groups.
    retail_revenue_group: int = 14
    services_revenue_group: int = 15
    shrinkage_group: int = 19
    card_fee_group: int = 20
    dc_allocation_group: int = 21
    cost_of_services_group: int = 22
    cogs_group: int = 23
    dc_allocation_ex_purchases_group: int = 24
    # Rates applied to revenue for the derived P&L entries, as fractions.
    shrinkage_rate: str = "0.02"
    card_fee_rate: str = "0.01"
    cost_of_services_rate: str = "0.663"
    # Placeholder code for the customer and seller of a stock row.
    unknown_member: str = "-1"
    # Warehouse member for positions without a warehouse.
    default_warehouse: str = "0"
    default_warehouse_name: str = "N/A"

    @property
    def load_time(self) -> dt.datetime:
        """Default load stamp of the raw layer: midnight of ``as_of``."""
        return dt.datetime.combine(self.as_of, dt.time())


DEFAULT = RetailConfig()
