"""Readers and writers for trade files, candle files, matrix folders and stored tables."""
