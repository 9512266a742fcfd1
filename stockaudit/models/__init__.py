"""Models fitted from grouped counts, so that scores are deterministic."""
