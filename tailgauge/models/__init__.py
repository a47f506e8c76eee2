"""Models trained on returns and positions. Training is deterministic."""
