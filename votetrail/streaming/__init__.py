"""Structured Streaming jobs: the import and the reports kept current as files arrive."""
