"""Output storage with atomic writes that are safe to retry."""
