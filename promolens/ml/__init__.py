"""Conversion models with MLlib: splits, feature stages, forests and evaluation."""
