"""Statistical analyses of how rainfall, day of week and product mix affect sales."""
