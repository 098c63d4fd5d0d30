"""Recipes, cross-validation and searches over preprocessing steps and model hyperparameters."""
