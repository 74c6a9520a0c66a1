"""Machine learning models. A module's `fit` saves its model to a new path, and its `predict` loads it."""
