"""DataFrame operators: summaries, SQL forms, windows, ordering helpers, features, models and metrics."""
