"""DataFrame operators: extraction, matching, cleaning, flags and aggregates."""
