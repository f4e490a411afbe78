"""Customer analytics across both sales systems: purchase summaries, identity resolution and segmentation."""
