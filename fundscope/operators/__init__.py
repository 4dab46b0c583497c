"""DataFrame-to-DataFrame steps: cleaning, reports, profiles, quantiles, features, models, metrics."""
