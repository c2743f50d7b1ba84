"""DataFrame transformations that process all companies at once."""
