"""Readers and writers for declared source tables, CSV landing directories, JSON Lines and warehouse tables."""
