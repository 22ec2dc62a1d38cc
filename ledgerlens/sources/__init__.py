"""Feeds, landing files and published tables."""
