"""Readers and writers for the raw file formats, and the schemas of the datasets."""
