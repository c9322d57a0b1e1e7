"""Logical plans for the warehouse models: staging views, the order fact, the daily mart and the star schema."""
