"""Readers for the raw tables and writers for report files."""
