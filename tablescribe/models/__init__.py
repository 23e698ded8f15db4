"""Pluggable models for annotating utterances: a live service, replay of recorded calls, and simple rules."""
