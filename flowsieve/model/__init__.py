"""The threat classifier and related unsupervised models."""
