"""DataFrame-to-DataFrame operators: conforming, rules, keys, dimensions,
joins, statistics, checks and sketches."""
