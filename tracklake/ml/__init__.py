"""Features, rules and MLlib models: bug severity, task duration, project risk, sales."""
