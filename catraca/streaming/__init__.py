"""Structured Streaming jobs that keep landing-area tables current as rows and files arrive."""
