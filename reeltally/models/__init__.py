"""Models trained on the ratings and the catalogue, and their evaluation metrics."""
