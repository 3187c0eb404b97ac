"""Readers, writers, schema guards and keyed feature tables."""
