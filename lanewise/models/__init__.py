"""Distributed training and inference for occupancy, speed, volume and failure models."""
