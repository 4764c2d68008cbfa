"""Tests for the corpus operators. All texts, addresses and numbers in them are synthetic."""
