"""Structured Streaming jobs. Each writes its results to persistent tables and resumes exactly where it stopped."""
