"""Structured Streaming loaders that keep the curated tables current."""
