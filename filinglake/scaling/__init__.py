"""Domain-independent join, ranking and graph utilities for large or skewed datasets."""
