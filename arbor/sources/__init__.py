"""Readers for the raw landed inputs."""
