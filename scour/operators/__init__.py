"""DataFrame-to-DataFrame operators: profiles, checks, cleaning transforms,
statistics, correlations, trends, segments, chart data and findings."""
