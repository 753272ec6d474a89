"""Fitted models and estimates."""
