"""Tests for the opsloom library."""
