"""Training, persistence, inference and evaluation for the irradiance models."""
