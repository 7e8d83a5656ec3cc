"""Structured Streaming jobs: validating feeds as they arrive, with restartable progress."""
