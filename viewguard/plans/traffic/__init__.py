"""View traffic processing: decoding, archiving, data quality and device reports."""
