"""Incremental and continuous jobs and windowed stream monitors."""
