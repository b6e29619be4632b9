"""Approximate queries based on sketches and samples, each with a stated error."""
