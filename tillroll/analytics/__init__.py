"""Catalog, customer, trend, market basket and staff analytics beyond the numbered reports."""
