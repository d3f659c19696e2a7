"""Daily sales models: random forest training, evaluation and inference, and a weekly forecast."""
