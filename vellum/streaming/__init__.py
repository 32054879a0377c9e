"""Jobs kept current over a stream of landing rows."""
