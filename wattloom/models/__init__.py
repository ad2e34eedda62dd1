"""Core data models, each implemented as a DataFrame transformation."""
