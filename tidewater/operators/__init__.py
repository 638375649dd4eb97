"""DataFrame-to-DataFrame operators: decoding, keyed changes, merges,
quality rules and reports."""
