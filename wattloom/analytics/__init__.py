"""Reports on energy use, device health and anomalies, built on the core models."""
