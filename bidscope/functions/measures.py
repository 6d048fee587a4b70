"""The eleven report measures: request funnel, auction, delivery and money.

Two rule sets exist. The default tests every measure on its own. The first-match rule
set reproduces a per-row classifier in which the first matching branch sets several
measures at once: valid and ad requests never count, a win that is also a bid counts
only as a bid, any other win also counts as a bid, and a click also counts as an
impression. A null in any tested field fails the test and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_COUNTS = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "impressions", "clicks", "media_impressions", "media_clicks",
]
MEASURE_AMOUNTS = ["spend", "cost"]
MEASURES = MEASURE_COUNTS + MEASURE_AMOUNTS

AUCTION_CHANNEL_MIN = 100000  # channels at or above this id run auctions
PRICE_SCALE = 1000.0  # prices are logged in thousandths of the money unit


def _c(name: str) -> Column:
    return F.col(name)


def _true(cond: Column) -> Column:
    """A test that treats null as false."""
    return F.coalesce(cond, F.lit(False))


def auction_base() -> Column:
    return ((_c("adplatformproviderid") >= AUCTION_CHANNEL_MIN) & (_c("iseffective") == 1)
            & (_c("isbilling") == 1))


def is_bid() -> Column:
    """B: an effective, billed bid on an auction channel with an order."""
    return _true(auction_base() & (_c("isbid") == 1) & (_c("adorderid") != 0))


def is_win() -> Column:
    """W: an effective, billed win on an auction channel."""
    return _true(auction_base() & (_c("iswin") == 1))


def measure_tests(rules: str = "standard") -> dict[str, Column]:
    """Per-row boolean test of each counted measure under the chosen rule set."""
    mode, node, eff, bill = _c("requestmode"), _c("processnode"), _c("iseffective"), _c("isbilling")
    bid, win = is_bid(), is_win()
    raw = _true((mode == 1) & (node >= 1))
    if rules == "standard":
        impression = _true((mode == 2) & (eff == 1))
        click = _true((mode == 3) & (eff == 1))
        return {
            "raw_requests": raw,
            "valid_requests": _true((mode == 1) & (node >= 2)),
            "ad_requests": _true((mode == 1) & (node == 3)),
            "bids": bid,
            "wins": win,
            "impressions": impression,
            "clicks": click,
            "media_impressions": impression & _true(bill == 1),
            "media_clicks": click & _true(bill == 1),
        }
    if rules == "first_match":
        impression = _true(mode.isin(2, 3) & (eff == 1))
        click = _true((mode == 3) & (eff == 1))
        return {
            "raw_requests": raw,
            "valid_requests": F.lit(False),
            "ad_requests": F.lit(False),
            "bids": bid | win,
            "wins": win & ~bid,
            "impressions": impression,
            "clicks": click,
            "media_impressions": impression & _true(bill == 1),
            "media_clicks": click & _true(bill == 1),
        }
    raise ValueError(f"unknown rule set {rules!r}")


def measure_aggregates(rules: str = "standard", names: list[str] | None = None) -> list[Column]:
    """Aggregate expressions for the named measures (all eleven by default).

    Counts are bigint; empty groups report 0. Money sums winprice/1000 and
    adpayment/1000 over won auctions; null prices add 0 and an empty sum is 0.
    """
    tests = measure_tests(rules)
    win = is_win()
    out = []
    for name in names or MEASURES:
        if name in tests:
            out.append(F.count_if(tests[name]).alias(name))
        elif name == "spend":
            out.append(_money(win, "winprice").alias(name))
        elif name == "cost":
            out.append(_money(win, "adpayment").alias(name))
        else:
            raise KeyError(name)
    return out


def _money(win: Column, price: str) -> Column:
    return F.coalesce(F.sum(F.when(win, _c(price) / PRICE_SCALE)), F.lit(0.0))
