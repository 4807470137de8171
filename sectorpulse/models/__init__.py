"""Forecasting, prediction and scoring models trained on order data."""
