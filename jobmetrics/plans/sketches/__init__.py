"""Approximate aggregations using mergeable, fixed-size sketches with documented error bounds."""
