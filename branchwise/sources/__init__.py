"""Reading the stored tables and incoming feeds, writing the store and exports."""
