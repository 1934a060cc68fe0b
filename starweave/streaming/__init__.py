"""Structured Streaming jobs: raw files into the star, live counts, and
standing loads of staged files. Every stream keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off."""
