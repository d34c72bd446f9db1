"""Sinks: the append-only offer history and the versioned current-offer store."""
