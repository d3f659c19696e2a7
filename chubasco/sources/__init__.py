"""Data sources and sinks: files, databases, document exports, the lake and the catalog."""
