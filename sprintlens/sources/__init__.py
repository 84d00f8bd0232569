"""Readers and writers: typed table scans, CSV folders and workbook folders."""
