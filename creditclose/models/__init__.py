"""Statistical models that support review. Their estimates never enter the reported snapshot."""
