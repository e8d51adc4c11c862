"""Reusable DataFrame operators: sequences and ranks, joins, profiles, history, words."""
