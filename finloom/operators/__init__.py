"""DataFrame-to-DataFrame transformations that do not read from paths or write to tables."""
