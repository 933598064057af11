"""DataFrame-to-DataFrame operators: cleaning, trends, breakdowns, registers, baskets,
profiles, regression, smoothing, ranking, exact and approximate quantiles."""
