"""Test suite for rostermart."""
