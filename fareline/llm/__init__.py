"""Text corpus preprocessing operators for LLM training. No other part of the library imports this package."""
