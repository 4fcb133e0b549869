"""Prediction models: training, scoring, saving and loading."""
