"""Parameters of the reconciliation, review and ingest jobs.

The defaults are the names and tolerances of the deployment the tables come
from; every job takes the dataclass as an argument so other users can supply
their own account names, payees and windows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class ReconcileParams:
    """Names and tolerances of the ledger reconciliation.

    Tolerances are inclusive.  ``lag`` is the bank date minus the shared
    expense date in days.
    """

    wallet_account: str = "everyday_checking"   # account peer payments go through
    peer_name: str = "PeerPay"                  # payee text of peer payments
    shared_account: str = "splitwise"           # account label of appended shares
    marketplace_prefix: str = "bazaar"          # six-character, case-folded name prefix
    rent_name: str = "Cashed Check Adjustment"  # rent paid by check
    # Settlement of outgoing peer payments: |net - amount| <= 1, lag 0..2.
    settle_tolerance: Decimal = Decimal("1.00")
    settle_lag: tuple[int, int] = (0, 2)
    # Netting of peer inflows: |net - amount| <= 1010, lag 0..20.
    inflow_tolerance: Decimal = Decimal("1010.00")
    inflow_lag: tuple[int, int] = (0, 20)
    # Group shares: marketplace 15 / +-1 day, rent 5 / +-15 days, general 5 / +-1 day.
    marketplace_tolerance: Decimal = Decimal("15.00")
    marketplace_lag: tuple[int, int] = (-1, 1)
    rent_tolerance: Decimal = Decimal("5.00")
    rent_lag: tuple[int, int] = (-15, 15)
    general_tolerance: Decimal = Decimal("5.00")
    general_lag: tuple[int, int] = (-1, 1)
    # Rows left out of the ledger: exact insurer names and a case-sensitive prefix.
    excluded_names: tuple[str, ...] = ("HOMESAFE INSURANCE", "AUTOSURE")
    excluded_prefix: str = "Bazaar Tips"
    # Categories that are not variable spend.
    fixed_categories: tuple[str, ...] = ("income", "transfer", "housing")
    # Which shared-expense column replaces a matched bank amount.
    share_column: str = "net_balance"
    # "all": a bank row matching two expenses appears twice; "best": once.
    group_matches: str = "all"


@dataclass(frozen=True)
class ReviewWindow:
    """The reporting window: ``as_of`` and the number of trailing days."""

    as_of: dt.date = dt.date(2023, 7, 5)
    days: int = 84

    @property
    def start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.days)


@dataclass(frozen=True)
class SkiSeason:
    start: dt.date = dt.date(2022, 11, 1)
    end: dt.date = dt.date(2023, 7, 5)
    snow_types: tuple[str, ...] = ("backcountry_ski", "alpine_ski", "snowboard")


@dataclass(frozen=True)
class HistoryStart:
    """Configured first day of each source; fetches never resume earlier."""

    wearables: dt.date = dt.date(2021, 10, 1)
    activities: dt.date = dt.date(2021, 10, 1)
    bank: dt.date = dt.date(2022, 3, 16)
    shared: dt.date = dt.date(2022, 11, 1)


RECONCILE = ReconcileParams()
WINDOW = ReviewWindow()
SEASON = SkiSeason()
STARTS = HistoryStart()
