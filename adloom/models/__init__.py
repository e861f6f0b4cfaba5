"""MLlib models trained on the input tables and evaluated on held-out data."""
