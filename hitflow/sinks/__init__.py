"""Writers: replaceable tables, replay-safe document stores, console."""
