"""Tables maintained incrementally by Structured Streaming to match their batch equivalents."""
