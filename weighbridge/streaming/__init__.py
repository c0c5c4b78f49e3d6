"""Structured Streaming jobs that keep output tables up to date between the weekly runs."""
