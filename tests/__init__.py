"""Test suite for foliomill."""
