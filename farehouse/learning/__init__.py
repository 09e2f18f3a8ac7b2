"""Models trained on trip data: tariffs, durations, tips and demand."""
