"""Detection and analysis pipelines that chain operators over a DataFrame of points."""
