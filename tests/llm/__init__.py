"""Tests for the training-data operators. All texts, insults and personal data in them are synthetic."""
