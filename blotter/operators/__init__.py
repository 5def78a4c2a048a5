"""DataFrame -> DataFrame operators over incident records and their aggregates."""
