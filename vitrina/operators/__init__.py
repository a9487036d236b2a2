"""Reusable DataFrame building blocks: cleaning, date windows, ranking."""
