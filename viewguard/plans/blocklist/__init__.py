"""Blocklist storage, filtering and audit reports."""
