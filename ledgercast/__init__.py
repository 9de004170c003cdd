"""Ledgercast forecasts whether the account behind an order will make a profit or a loss, and by how much."""

from ledgercast.settings import DateWindow, ModelSize, Settings

__all__ = ["DateWindow", "ModelSize", "Settings"]
