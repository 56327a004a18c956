"""Incident category prediction from time and location: features, training, experiments and scoring."""
