"""End-to-end jobs over stored and landed tables."""
