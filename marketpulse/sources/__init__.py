"""Batch and streaming readers for the shop's raw inputs."""
