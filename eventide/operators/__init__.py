"""DataFrame -> DataFrame operators: ordered scans, episodes, sessions, records, vectors, models."""
