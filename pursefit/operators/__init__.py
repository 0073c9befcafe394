"""Relational building blocks the jobs share: band joins, rule lookups,
first-wins merges and copy-preserving collapses."""
