"""Tests for marketframe."""
