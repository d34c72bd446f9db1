"""Structured Streaming jobs: scoring sign-ups, landing the topic, running reports."""
