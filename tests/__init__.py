"""Tests for the floorpulse library."""
