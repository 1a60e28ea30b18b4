"""DataFrame-to-DataFrame operators: profiling, reshaping, splits, models and evaluation."""
