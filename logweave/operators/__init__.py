"""DataFrame -> DataFrame transformations: parsing, geography, sessions, metrics."""
