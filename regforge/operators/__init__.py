"""DataFrame-to-DataFrame operators: cleaning, quantiles, profiling,
features, evaluation."""
