"""Structured Streaming jobs that keep warehouse tables current as trips and requests arrive."""
