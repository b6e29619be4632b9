"""Results and run timings as time-series points."""
