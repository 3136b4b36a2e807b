"""Structured Streaming jobs over landed enrolment rows."""
