"""DataFrame-in, DataFrame-out operators: encoders, lookups, behaviour, ranks, profiles, repair, metrics."""
