"""Auxiliary data loads: item descriptions, the run log and road-crash CSV files."""
