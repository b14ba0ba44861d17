"""Daily market data on Spark: from raw provider feeds to published tables and analyses."""

from closebell.market.view import Market
from closebell.settings import MarketSettings

__all__ = ["Market", "MarketSettings"]
