"""DataFrame-in, DataFrame-out operators for ranking, retail, weather, sales, text, factors and ML."""
