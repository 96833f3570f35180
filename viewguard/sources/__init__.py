"""Readers and decoders for tables, raw files, stream envelopes and databases."""
