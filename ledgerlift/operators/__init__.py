"""DataFrame-to-DataFrame operators of the outbox engine."""
