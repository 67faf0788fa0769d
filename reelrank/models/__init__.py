"""Models that can be trained, saved, loaded and used for inference."""
