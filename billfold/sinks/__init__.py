"""File outputs: every write refuses an existing target and publishes atomically."""
