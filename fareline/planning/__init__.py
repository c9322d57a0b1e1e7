"""Forecasting and planning: cancellation risk, demand, fare imputation, customer segments, rosters and pricing."""
