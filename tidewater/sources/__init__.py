"""Readers: transport records, landed change files, bucket notices,
domain definition files, the source registry and snapshot tables."""
