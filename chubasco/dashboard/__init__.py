"""Dashboard measures and standard reports over the star schema."""
