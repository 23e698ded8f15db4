"""Batch jobs that publish transcripts and populate and maintain event stores."""
