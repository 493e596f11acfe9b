"""Readers and writers of raw payment files."""

from paystar.sources.flatfiles import read_payment_files, to_flat_rows, write_payment_files

__all__ = ["read_payment_files", "to_flat_rows", "write_payment_files"]
