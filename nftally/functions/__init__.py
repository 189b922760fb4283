"""Column expressions shared by the jobs; all are built-in Spark functions."""

from nftally.functions import ledger

__all__ = ["ledger"]
