"""Column functions: text, time, JSON, scores, keys and geodesic distance."""
