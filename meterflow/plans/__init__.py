"""Ready-made jobs: each reads a folder of tables and returns the result DataFrame."""
