"""Readers. A missing folder is treated as empty."""
