"""Lightweight models trained with a few aggregations, so they are deterministic and scale like any report."""
