"""Domain-independent query patterns that preserve parallelism under heavy key skew."""
