"""Ready-made jobs over one delivery folder: each takes (spark, folder) and returns a DataFrame."""
