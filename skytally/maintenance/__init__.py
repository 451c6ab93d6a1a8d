"""Table maintenance jobs. Each one is safe to rerun after an interruption."""
