"""Streaming jobs that incrementally update tables as pages and hits arrive."""
