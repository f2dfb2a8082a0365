"""Input sources and schemas for lines and broker records."""
