"""Three-arm experiment to determine which promotion generates the highest weekly sales."""
