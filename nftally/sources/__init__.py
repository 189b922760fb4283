"""Readers for ledger tables, landed files and fetched payloads."""

from nftally.sources.tables import read_table, Tables

__all__ = ["read_table", "Tables"]
