"""Statistical models that are fitted on and applied to whole tables."""
