"""Tests of the fundscope package."""
