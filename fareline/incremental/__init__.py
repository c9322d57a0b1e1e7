"""Incrementally update stored tables from new and corrected exports, without a full rebuild."""
