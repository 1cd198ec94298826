"""A/B test of how moving a game's first gate from level 30 to 40 affects player engagement."""
