"""Composed jobs: the batch load, sequential loads, and the pieces they share."""
