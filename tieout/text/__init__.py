"""Pluggable text models that score the similarity of two descriptions."""
