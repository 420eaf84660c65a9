"""End-to-end jobs: the layered workforce run, workforce analytics, and table maintenance."""
