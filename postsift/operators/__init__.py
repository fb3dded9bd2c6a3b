"""DataFrame -> DataFrame operators: profiling, rows, lexicon, features, models, metrics."""
