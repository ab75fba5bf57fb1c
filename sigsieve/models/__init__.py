"""Trained classifiers and the inference code that turns event features into probability columns."""
