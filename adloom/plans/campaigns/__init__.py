"""Daily campaign delivery, pacing and health."""
