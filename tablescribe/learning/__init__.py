"""Lightweight local models trained on the language model's historical outputs."""
