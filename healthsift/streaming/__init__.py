"""Structured Streaming versions of the jobs: tables read as unbounded streams."""
