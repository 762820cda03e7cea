"""Reusable relational building blocks (versions, fan-out, selection, itemsets)."""
