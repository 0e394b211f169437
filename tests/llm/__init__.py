"""Tests for the corpus operators. All inline text samples are synthetic."""
