"""Scans, change streams, the versioned outbox store and the receiver sink."""
