"""Ready-made jobs: each reads the captured tables under a base folder and returns a DataFrame."""
