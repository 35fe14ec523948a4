"""Tests for the shuffle and I/O volume of expensive jobs relative to their input size."""
