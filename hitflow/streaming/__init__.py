"""Structured Streaming jobs: live counts, visitor windows with late-data
dropping, replay-safe document and trade sinks, checkpointed resumption."""
