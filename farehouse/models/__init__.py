"""The warehouse models: staging views, zone dimension, trip fact and marts."""
