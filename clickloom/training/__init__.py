"""Logistic regression training: a single model, several in shared passes, or one per group."""
