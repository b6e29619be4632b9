"""Analyses of the readings beyond the two standard reports."""
