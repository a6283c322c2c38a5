"""Sinks: keyed tables fed by micro-batches, and topic publishing."""
