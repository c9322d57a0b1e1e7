"""Data quality audits for data that is dropped, defaulted or double-counted during loading and modelling."""
