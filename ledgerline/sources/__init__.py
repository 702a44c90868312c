"""Readers for the wholesale model's tables."""

from ledgerline.sources.catalog import Catalog, catalog

__all__ = ["Catalog", "catalog"]
