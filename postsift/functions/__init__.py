"""Column -> Column text rules: patterns, cleaners, tokenizers, labels and retweet tests."""
