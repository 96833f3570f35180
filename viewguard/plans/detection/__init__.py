"""Abusive IP detection using the rate rule and supporting analyses."""
