"""Jobs kept current while input files keep arriving (Structured Streaming)."""
