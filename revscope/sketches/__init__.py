"""Approximate aggregations using fixed-size sketches, built per task and merged after a shuffle."""
