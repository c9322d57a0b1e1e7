"""Spark pipelines to ingest, model and report on the order exports of a ride and delivery fleet."""
