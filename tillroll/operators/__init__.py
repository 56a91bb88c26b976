"""Cleaning, data-quality and analytical operators: ``DataFrame -> DataFrame`` functions."""
