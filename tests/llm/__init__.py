"""Tests for the training-data operators. All generated text is synthetic."""
