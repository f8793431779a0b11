"""Models trained on graph structure and evaluated on held-out labels."""
