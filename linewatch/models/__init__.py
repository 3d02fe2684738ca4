"""Models trained on the telemetry. Each model is a plain table, so it is stored and inspected like any other."""
