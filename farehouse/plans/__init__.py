"""Jobs that load, build and maintain a persisted warehouse."""
