"""Per-item view metrics: trailing counts, surges, alerts and popularity."""
