"""Data sources and sinks: archive tables, transcripts, message logs and event stores."""
