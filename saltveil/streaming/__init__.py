"""Streaming jobs that incrementally update masked tables and their monitors as files arrive.

Feeds may deliver duplicate or arbitrarily late rows, so no watermark can bound the state. It is
stored in tables instead, and each micro-batch reads and rewrites only the state for its own keys.
"""
