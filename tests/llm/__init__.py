"""Tests for the corpus operators. All generated texts, turns and URLs are synthetic."""
