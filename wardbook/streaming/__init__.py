"""Continuous loading of feeds and live reports with Structured Streaming."""
