"""The end-to-end batch pipeline, from raw inputs to all published tables."""
