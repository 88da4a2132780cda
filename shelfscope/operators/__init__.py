"""DataFrame operators: cleaning, features, scoring, reports, sampling, text and models."""
