"""End-to-end jobs. Each job takes a session and the folder holding the raw tables."""
