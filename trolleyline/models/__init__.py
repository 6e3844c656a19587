"""Models trained with MLlib. Each trainer returns a fitted model and its held-out predictions."""
