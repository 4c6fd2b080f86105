"""Aggregate reports on the forum, the dumps and the datasets built from them."""
