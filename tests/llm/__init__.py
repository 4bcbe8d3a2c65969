"""Tests for the training-data operators. All texts, addresses, numbers and keys are synthetic."""
