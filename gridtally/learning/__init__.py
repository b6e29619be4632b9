"""Models trained on the readings and run timings. Results are deterministic for a given input and seed."""
