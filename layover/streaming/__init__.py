"""Streaming jobs that update their outputs incrementally as files arrive in a directory.

Each job stores its checkpoint in its output directory. On restart it resumes from that checkpoint
without losing or double-counting rows.
"""
