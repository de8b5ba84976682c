"""Forecasting and other models fitted on the feature tables."""
