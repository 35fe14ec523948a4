"""I/O utilities for reading the gym's tables and publishing results."""
