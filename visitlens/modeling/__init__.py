"""Revenue model: features, boosted trees with early stopping, folds and importance."""
