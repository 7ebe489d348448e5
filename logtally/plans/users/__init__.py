"""Per-user usage metrics, sessions and abuse detection."""
