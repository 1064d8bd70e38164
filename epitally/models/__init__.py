"""Statistical models, fitted for every group of a DataFrame at once."""
