"""Batch and streaming abuse detection and item analytics for e-commerce view events."""

__version__ = "0.1.0"
