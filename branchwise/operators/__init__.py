"""DataFrame-to-DataFrame operators of the incident reports. All stay lazy."""
