"""Warehouse models: staging views, zone dimension, trip facts and revenue mart."""
