"""Forecasting, scoring and recommendation models for sales data, evaluated on holdout sets."""
