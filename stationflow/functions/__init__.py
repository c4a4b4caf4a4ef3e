"""Column expression helpers. None of them triggers a shuffle or performs I/O."""
